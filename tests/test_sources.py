"""Tests for reading delivered files and bulk exports. Malformed inputs are synthetic."""

import csv
import io
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.comparison import assert_rows_equal
from tests.plans import recorded_plans
from tests.shops import RUN_TIME, make_delivery, line, make_order_xml, write_raw_tables
from tests.unpacking import delivered_customers, delivered_lines
from tillbook.queries import ingestion
from tillbook.session import session_settings
from tillbook.sources import deliveries, exports, records

HEADER = "customer_id,customer_name,mobile_number,region"
INGESTION_TIME = RUN_TIME.replace(tzinfo=None)


def split(splitter, text):
    columns, parsed_records = splitter(text.encode())
    return sorted(set(columns)), list(parsed_records)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("\N{BOM}a,b\r\n1,2\r\n", [{"a": "1", "b": "2"}]),
        ("\n\na,b\n\n \nNA,\n", [{"a": "NA", "b": ""}]),
        ('a,b\n"x, ""y""\r\n\nz", 2 ', [{"a": 'x, "y"\r\n\nz', "b": " 2 "}]),
        ('a,b\n1\n""\n', [{"a": "1", "b": ""}, {"a": "", "b": ""}]),
        ("a,b,a\n1,2,3", [{"a": "1", "b": "2"}]),
        ('a,b\n5" disk,2', [{"a": '5" disk', "b": "2"}]),
        ("a,b\n", []),
    ],
)
def test_parses_csv_records(text, expected):
    assert split(records.split_csv, text) == (["a", "b"], expected)


def test_csv_fields_have_no_length_limit():
    long_value = "n" * 500_000
    assert split(records.split_csv, f'a\n"{long_value}"')[1] == [{"a": long_value}]


@pytest.mark.parametrize(
    "text", ["", "\N{BOM}\n\n", 'a,b\n1,"2', 'a,b\n1,"2\n', "a,b\n1,2,"]
)
def test_malformed_csv_raises(text):
    with pytest.raises(records.MalformedFileError):
        split(records.split_csv, text)


@settings(database=None)
@given(st.lists(st.tuples(st.text('x,"\r\n '), st.text('x,"\r\n '))))
def test_csv_round_trip(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b"), *rows])
    assert split(records.split_csv, buffer.getvalue())[1] == [
        {"a": a, "b": b} for a, b in rows
    ]


@pytest.mark.parametrize("step", [1, 7, records.XML_BYTES_PER_STEP])
def test_xml_parsing_is_independent_of_chunk_size(monkeypatch, step):
    monkeypatch.setattr(records, "XML_BYTES_PER_STEP", step)
    text = """<?xml version="1.0" encoding="ISO-8859-1"?>
    <orders>
      <order id="7"><a> é &amp; <![CDATA[<x>]]><!-- note -->y </a><b/></order>
      <group><order><c>not a record</c></order></group>
      <order><a>first</a><a>last<i>inner</i>tail</a></order>
    </orders>"""
    assert split(records.split_xml, text)[1] == [
        {"a": " é & <x>y ", "b": None},
        {"a": "last"},
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "<orders><order>",
        "<orders><a></b></orders>",
        "<orders>a & b</orders>",
        '<!DOCTYPE o [<!ENTITY e SYSTEM "file:///made/up">]><orders>&e;</orders>',
    ],
)
def test_malformed_xml_raises(text):
    with pytest.raises(records.MalformedFileError):
        split(records.split_xml, text)


@pytest.fixture(scope="module")
def mixed_deliveries(tmp_path_factory):
    header = "region,customer_id,customer_name,mobile_number,Tier, tier ,_batch"
    valid_csv = f"{header}\nwest, C1,,5,a,b,1"
    valid_xml = make_order_xml([line(channel="app"), {"order_id": "O2", "sku_id": ""}])
    customer_files = [
        make_delivery("a.csv", valid_csv, datetime(2025, 1, 1, tzinfo=UTC)),
        make_delivery("again.csv", valid_csv, datetime(2025, 2, 1, tzinfo=UTC)),
        make_delivery("header.csv", f"{HEADER},tier", datetime(2025, 3, 1, tzinfo=UTC)),
        make_delivery("cased.csv", "Customer_ID,customer_name,mobile_number\n1,2,3"),
        make_delivery("both.csv", "customer_id\n1,2"),
    ]
    order_files = [
        make_delivery("a.xml", valid_xml),
        make_delivery("cut.xml", valid_xml[:-3]),
        make_delivery("none.xml", "<orders/>"),
    ]
    data_dir = tmp_path_factory.mktemp("deliveries")
    return write_raw_tables(
        data_dir, customer_csv_files=customer_files, order_xml_files=order_files
    )


def test_reports_load_status_for_every_file(spark, mixed_deliveries):
    all_tags = "mobile_number,order_date_time,order_id,sku_count,sku_id,total_amount"
    expected = [
        ("customers", "a.csv", "loaded", None, 1),
        ("customers", "again.csv", "loaded", None, 1),
        ("customers", "header.csv", "loaded", None, 0),
        ("customers", "cased.csv", "missing_columns", "customer_id,region", 0),
        ("customers", "both.csv", "malformed", None, 0),
        ("orders", "a.xml", "loaded", None, 2),
        ("orders", "cut.xml", "malformed", None, 0),
        ("orders", "none.xml", "missing_columns", all_tags, 0),
    ]
    assert_rows_equal(ingestion.bronze_layer_run(spark, mixed_deliveries), expected)
    dry_run_df = ingestion.required_columns(spark, mixed_deliveries).drop(
        "delivered_at", "problem"
    )
    assert_rows_equal(dry_run_df, [row[:4] for row in expected])


def test_bronze_preserves_raw_values(spark, mixed_deliveries):
    assert_rows_equal(
        ingestion.bronze_customers_ingest(spark, mixed_deliveries),
        [
            (name, 0, " C1", "", "5", "west", INGESTION_TIME)
            for name in ("a.csv", "again.csv")
        ],
    )
    assert_rows_equal(
        ingestion.bronze_orders_ingest(spark, mixed_deliveries),
        [
            ("a.xml", 0, *line().values(), INGESTION_TIME),
            ("a.xml", 1, "O2", *[None] * 5, INGESTION_TIME),
        ],
    )


@pytest.mark.parametrize(
    ("ingest", "unpack"),
    [
        (ingestion.bronze_customers_ingest, delivered_customers),
        (ingestion.bronze_orders_ingest, delivered_lines),
    ],
)
def test_ingestion_matches_reference_parser(spark, medium_shop, ingest, unpack):
    assert_rows_equal(
        ingest(spark, medium_shop),
        [(*row, INGESTION_TIME) for row in unpack(medium_shop)],
    )


def test_schema_drift_merges_column_name_variants(spark, mixed_deliveries):
    drift_df = ingestion.source_schema_drift(spark, mixed_deliveries)
    date_range = (datetime(2025, 1, 1), datetime(2025, 3, 1))
    assert_rows_equal(
        drift_df.filter("dataset = 'customers'").drop("dataset"),
        [
            ("customer_id", True, 1, 3, 2, *date_range),
            ("customer_name", True, 1, 3, 0, *date_range),
            ("mobile_number", True, 1, 3, 2, *date_range),
            ("region", True, 1, 3, 2, *date_range),
            ("tier", False, 3, 3, 2, *date_range),
        ],
    )
    filled_counts = {row.column_name: row.filled_records for row in drift_df.collect()}
    assert (
        filled_counts["order_id"],
        filled_counts["sku_id"],
        filled_counts["channel"],
    ) == (2, 1, 1)


def test_maps_raw_column_names_to_normalized_names(spark, mixed_deliveries):
    name_mapping_df = ingestion.normalize_names(spark, mixed_deliveries)
    assert_rows_equal(
        name_mapping_df.filter("NOT spelling <=> column_name").drop("dataset"),
        [("Tier", 2, "tier"), (" tier ", 2, "tier"), ("_batch", 2, None)],
    )


def test_rejects_non_utf8_file_without_affecting_others(spark, tmp_path):
    (tmp_path / "good.csv").write_text(f"{HEADER}\nC1,Zoë,5,West", encoding="utf-8")
    (tmp_path / "latin.csv").write_text(f"{HEADER}\nC2,Zoë,5,West", encoding="latin-1")
    feed = deliveries.CUSTOMER_FEED
    parsed_df = deliveries.parse_deliveries(
        deliveries.read_deliveries(spark, str(tmp_path)), feed
    )
    assert_rows_equal(
        deliveries.build_bronze_records(parsed_df, feed).select("customer_name"),
        [("Zoë",)],
    )
    status_df = deliveries.file_verdicts(parsed_df, feed)
    assert_rows_equal(status_df.select("status"), [("loaded",), ("malformed",)])


def test_csv_export_preserves_empty_fields_and_quotes(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text(f'{HEADER},tier\nC1,"Bo ""B"",\nLin",,NA,x\n')
    assert_rows_equal(
        exports.load_customer_export(spark, str(path), RUN_TIME),
        [("C1", 'Bo "B",\nLin', "", "NA", "x", f"file:{path}", 0, INGESTION_TIME)],
    )


@pytest.fixture
def tiny_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        yield


def test_record_index_is_contiguous_across_csv_splits(spark, tiny_splits, tmp_path):
    for name in "ab":
        body = "".join(f"{n},{name},5,West\n" for n in range(500))
        (tmp_path / f"{name}.csv").write_text(f"{HEADER}\n{body}")
    assert (
        exports.scan_csv(spark, str(tmp_path), splittable=True).rdd.getNumPartitions()
        > 9
    )
    bronze_df = exports.load_customer_export(
        spark, str(tmp_path), RUN_TIME, splittable=True
    )
    expected = [(str(n), n) for n in range(500)] * 2
    assert_rows_equal(bronze_df.select("customer_id", "_record_index"), expected)


def test_single_xml_file_is_split_across_partitions(spark, tiny_splits, tmp_path):
    path = tmp_path / "orders.xml"
    path.write_text(make_order_xml(line(str(n)) for n in range(300)))
    assert (
        exports.scan_xml(spark, str(path), splittable=True).rdd.getNumPartitions() > 50
    )
    bronze_df = exports.load_order_export(spark, str(path), RUN_TIME, splittable=True)
    assert_rows_equal(
        bronze_df.select("order_id", "_xml_order_index"),
        [(str(n), n) for n in range(300)],
    )


def test_record_indexing_materializes_scan_as_zstd_parquet(spark, tmp_path):
    (tmp_path / "orders.xml").write_text(make_order_xml(line(str(n)) for n in range(3)))
    bronze_df = exports.load_order_export(
        spark, str(tmp_path), RUN_TIME, splittable=True
    )
    scan_files = [file for file in bronze_df.inputFiles() if "/scan-" in file]
    assert scan_files and all(file.endswith(".zstd.parquet") for file in scan_files)


@pytest.mark.parametrize("splittable", [False, True])
def test_xml_export_reads_tags_as_strings(spark, tmp_path, splittable):
    path = tmp_path / "orders.xml"
    path.write_text(
        '<?xml version="1.0"?><orders><order x="1"><a> 007 </a><b></b></order><!-- <order> -->'
        "<order><a>1</a><a>2</a><b><![CDATA[<c>]]>&amp;</b></order></orders>"
    )
    assert_rows_equal(
        exports.scan_xml(spark, str(path), splittable), [(" 007 ", None), ("2", "<c>&")]
    )


@pytest.mark.parametrize("splittable", [False, True])
def test_invalid_or_missing_exports_raise(spark, tmp_path, splittable):
    (tmp_path / "cased.csv").write_text(
        "Customer_ID,customer_name,mobile_number,region\n1,2,3,4"
    )
    (tmp_path / "short.xml").write_text(make_order_xml([{"order_id": "O1"}]))
    (tmp_path / "broken.xml").write_text(
        make_order_xml([line()]).replace("</sku_id>", "</sku>")
    )
    with pytest.raises(exports.MissingColumnsError, match="customer_id"):
        exports.load_customer_export(
            spark, str(tmp_path / "cased.csv"), RUN_TIME, splittable
        )
    with pytest.raises(exports.MissingColumnsError, match="sku_id"):
        exports.load_order_export(
            spark, str(tmp_path / "short.xml"), RUN_TIME, splittable
        )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        exports.load_order_export(
            spark, str(tmp_path / "broken.xml"), RUN_TIME, splittable
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        exports.load_customer_export(
            spark, str(tmp_path / "absent.csv"), RUN_TIME, splittable
        )


@pytest.mark.parametrize("splittable", [False, True])
@pytest.mark.parametrize(
    "ending", ["", "<order_id>2", "</order>", "</order>\n", "</ord"]
)
def test_truncated_export_raises(spark, tmp_path, splittable, ending):
    full_xml = make_order_xml(line(str(n)) for n in range(3))
    (tmp_path / "whole.xml").write_text(full_xml)
    (tmp_path / "cut.xml").write_text(
        ending and full_xml[: full_xml.rindex(ending) + len(ending)]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|cut.xml"):
        exports.scan_xml(spark, str(tmp_path), splittable).collect()


def test_splittable_export_supports_wide_schemas_and_files_without_records(
    spark, tmp_path
):
    record = {f"tag{n:04d}": str(n) for n in range(1001)}
    (tmp_path / "wide.xml").write_text(
        f"\ufeff<!-- a -->{make_order_xml([record])}\n<!-- z -->\n"
    )
    (tmp_path / "none.xml").write_text('<?xml version="1.0"?>\n<orders/>')
    scanned_df = exports.scan_xml(spark, str(tmp_path), splittable=True)
    assert [row.asDict() for row in scanned_df.collect()] == [record]


def test_root_element_check_searches_only_file_head_and_tail(spark, tmp_path):
    (tmp_path / "orders.xml").write_text(make_order_xml(line(str(n)) for n in range(3)))
    with recorded_plans(spark) as plans:
        assert exports.scan_xml(spark, str(tmp_path)).count() == 3
    scan_stage = next(plan for plan in plans if "is_whole" in plan).rpartition(
        "Exchange "
    )[2]
    assert "FileScan text" in scan_stage and "DOCTYPE" not in scan_stage


def test_schema_inference_includes_tags_from_later_records(spark, tmp_path):
    (tmp_path / "one.xml").write_text(make_order_xml([{"a": 1}, {"b": 2, "c": 3}]))
    (tmp_path / "two.xml").write_text(make_order_xml([{"d": 4}]))
    expected = [
        ("1", None, None, None),
        (None, "2", "3", None),
        (None, None, None, "4"),
    ]
    assert_rows_equal(exports.scan_xml(spark, str(tmp_path), splittable=True), expected)


def test_zero_byte_file_is_reported_as_malformed(spark, tmp_path):
    (tmp_path / "good 100%.xml").write_text(make_order_xml([line()]))
    (tmp_path / "empty 100%.xml").touch()
    deliveries_df = deliveries.read_deliveries(spark, str(tmp_path))
    feed = deliveries.ORDER_FEED
    status_df = deliveries.file_verdicts(
        deliveries.parse_deliveries(deliveries_df, feed), feed
    )
    expected = {"good": "loaded", "empty": "malformed"}
    assert_rows_equal(
        status_df.filter("delivered_at is not null").select("file_name", "status"),
        [
            (f"file:{tmp_path}/{name} 100%.xml", status)
            for name, status in expected.items()
        ],
    )
