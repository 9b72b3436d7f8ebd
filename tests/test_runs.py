"""End-to-end tests from source files to gold, using a published sample and its published results."""

import json
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, rows_of, sql_rows
from tests.shops import make_customer, line, make_order_xml, write_raw_tables
from tests.unpacking import delivered_customers, delivered_lines
from tillbook import cli
from tillbook.operators import enrichment, kpis, reconciliation, reports
from tillbook.plans import bronze, full_run, gold, silver
from tillbook.queries import ingestion, runs
from tillbook.queries.shop import ShopDataset
from tillbook.storage.snapshots import SnapshotStore
from tillbook.streaming.arrivals import read_parquet_stream
from tillbook.streaming.layers import FilesToGold, union_feeds

RUN_TIME = datetime(2025, 11, 7, 8, 48, 14, tzinfo=UTC)

CUSTOMERS_CSV = """customer_id,customer_name,mobile_number,region
CUST-001,Aarav Mehta,9123456781,West
CUST-002,Neha Sharma,9123456782,North
CUST-003,Rohan Gupta,9123456783,South
CUST-004,Priya Iyer,9123456784,West
CUST-005,Kabir Singh,9123456785,Central
"""
# Each entry is (order ID, mobile number, timestamp, total amount, quantity by SKU).
ORDERS = [
    (
        "ORD-2025-0001",
        "9123456781",
        "2025-10-12T09:15:32",
        7450,
        {1001: 2, 1004: 1, 1010: 3},
    ),
    (
        "ORD-2025-0002",
        "9123456781",
        "2025-11-01T14:22:10",
        5299,
        {1002: 1, 1007: 2, 1011: 1},
    ),
    (
        "ORD-2025-0003",
        "9123456782",
        "2025-09-30T18:45:55",
        8930,
        {1003: 4, 1008: 1, 1010: 2, 1012: 1},
    ),
]
EXPECTED_REPORT = f"""{"=" * 60}
BUSINESS REPORT
{"=" * 60}
Date: 2025-11-07 08:48:14

EXECUTIVE SUMMARY
{"-" * 30}
Total Revenue: ₹73,967
Total Orders: 3
Repeat Customers: 1
Regions: 2

REPEAT CUSTOMERS
{"-" * 30}
- Aarav Mehta: 2 orders

MONTHLY TRENDS
{"-" * 30}
- 2025-09: 1 orders, ₹35,720
- 2025-10: 1 orders, ₹22,350
- 2025-11: 1 orders, ₹15,897

REGIONAL PERFORMANCE
{"-" * 30}
- West: ₹38,247
- North: ₹35,720

TOP CUSTOMERS (30 DAYS)
{"-" * 30}
- Aarav Mehta: ₹38,247

{"=" * 60}
End of Report
{"=" * 60}
"""


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("sample")
    lines = [
        line(order_id, mobile, time, f"SKU-{sku}", count, total, Channel="app")
        for order_id, mobile, time, total, quantities in ORDERS
        for sku, count in quantities.items()
    ]
    (source_dir / "customers.csv").write_text(CUSTOMERS_CSV)
    (source_dir / "orders.xml").write_text(make_order_xml(lines))
    return bronze.Deliveries(
        str(source_dir / "customers.csv"), str(source_dir / "orders.xml")
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("runs")


@pytest.fixture(scope="module")
def run(spark, sources, output):
    return full_run.run_all(spark, sources, str(output), RUN_TIME)


def read_text_output(path: str) -> str:
    parts = sorted(Path(path.removeprefix("file:")).glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_sample_kpis(run):
    assert [
        rows_of(table) for table in gold.read_kpis(run.layers["gold"]).in_order()
    ] == [
        [("Aarav Mehta", 2)],
        [("2025-09", 1, 35720), ("2025-10", 1, 22350), ("2025-11", 1, 15897)],
        [("West", 38247), ("North", 35720)],
        [("Aarav Mehta", 38247)],
    ]


def test_sample_additional_metrics(run):
    read_table = run.layers["gold"].table
    segments = read_table("customer_segmentation").drop(
        "mobile_number", "first_order", "last_order"
    )
    assert_rows_equal(
        segments,
        [
            (38247, 6374.5, 6, 20, "VIP", "Aarav Mehta", "West"),
            (35720, 8930, 4, 0, "New", "Neha Sharma", "North"),
        ],
    )
    products = rows_of(read_table("product_analysis").orderBy(F.desc("total_revenue")))
    assert (len(products), products[0]) == (9, ("SKU-1010", 2, 5, 16380, 3276))
    assert_rows_equal(
        read_table("seasonal_analysis_dow_trends").drop("dimension"),
        [("Saturday", 3, 15897), ("Sunday", 3, 22350), ("Tuesday", 4, 35720)],
    )


def test_dataframe_and_sql_kpis_match_on_sample(run):
    row_counts = (5, 10, 5, 10)
    assert_rows_equal(
        run.summary(),
        [
            ("repeat_customers", 1, 1, "CONSISTENT", 2, *row_counts),
            ("monthly_trends", 3, 3, "CONSISTENT", 73967, *row_counts),
            ("regional_revenue", 2, 2, "CONSISTENT", 73967, *row_counts),
            ("top_customers_30d", 1, 1, "CONSISTENT", 38247, *row_counts),
        ],
    )


def test_silver_passes_all_checks_and_preserves_extra_xml_field(run):
    assert_rows_equal(
        run.layers["silver"].table("checks").select("status"), [("PASS",)] * 15
    )
    assert_rows_equal(
        run.layers["silver"].table("orders").select("channel"), [("app",)] * 10
    )


def test_writes_text_report(run):
    assert (
        read_text_output(
            reports.report_path(run.layers["gold"].folder, RUN_TIME, "txt")
        )
        == EXPECTED_REPORT
    )


def test_writes_json_report_and_manifest(run):
    gold_dir = run.layers["gold"].folder
    text = read_text_output(reports.report_path(gold_dir, RUN_TIME, "json"))
    records = [json.loads(record) for record in text.splitlines()]
    assert len(records) == 8
    assert {
        "section": "summary",
        "report_date": "2025-11-07T08:48:14+00:00",
        "total_revenue": 73967,
        "total_orders": 3,
        "repeat_customers": 1,
        "regions_covered": 2,
    } in records
    manifest = json.loads(
        Path(gold_dir.removeprefix("file:"), "manifest.json").read_text()
    )
    count_fields = (
        "kpis_calculated",
        "additional_metrics_calculated",
        "reports_generated",
    )
    assert [manifest[name] for name in count_fields] == [4, 3, 2]
    assert manifest["duration_seconds"] > 0


def test_rerunning_completed_run_is_noop(spark, sources, output, run):
    mtimes_before = get_file_mtimes(output)
    assert full_run.run_all(spark, sources, str(output), RUN_TIME).reused == set(
        run.layers
    )
    assert get_file_mtimes(output) == mtimes_before


def test_run_resumes_after_write_failure_without_source_files(
    spark, sources, run, tmp_path, monkeypatch
):
    enrich_orders = enrichment.enrich_orders

    def failing_enrich_orders(*args, **kwargs):
        fault = F.when(F.month("order_date_time") > 10, F.raise_error("made-up fault"))
        return enrich_orders(*args, **kwargs).withColumn("fault", fault.cast("string"))

    with monkeypatch.context() as patch, pytest.raises(
        full_run.LayerFailedError, match="silver"
    ):
        patch.setattr(enrichment, "enrich_orders", failing_enrich_orders)
        full_run.run_all(spark, sources, str(tmp_path), RUN_TIME)
    assert list(tmp_path.glob("silver/*/attempt-0001/customers"))
    assert SnapshotStore(spark, str(tmp_path)).run_ids("silver") == []

    mtimes_after_failure = get_file_mtimes(tmp_path)
    resumed = full_run.run_all(
        spark, bronze.Deliveries("gone", "gone"), str(tmp_path), RUN_TIME
    )
    assert resumed.reused == {"bronze"}
    assert mtimes_after_failure.items() <= get_file_mtimes(tmp_path).items()
    for name in run.layers["gold"].table_names:
        assert_rows_equal(
            resumed.layers["gold"].table(name), run.layers["gold"].table(name)
        )


def test_incomplete_or_stale_layers_are_rebuilt(spark, sources, tmp_path):
    def run_pipeline(further_metrics):
        return full_run.run_all(
            spark, sources, str(tmp_path), RUN_TIME, further_metrics
        )

    assert len(run_pipeline(further_metrics=False).layers["gold"].table_names) == 4
    rerun = run_pipeline(further_metrics=True)
    assert (rerun.reused, len(rerun.layers["gold"].table_names)) == (
        {"bronze", "silver"},
        9,
    )
    silver.run_silver(SnapshotStore(spark, str(tmp_path)), RUN_TIME)
    assert run_pipeline(further_metrics=False).reused == {"bronze", "silver"}


def test_missing_source_fails_run(spark, sources, tmp_path):
    invalid_sources = sources._replace(orders=str(tmp_path / "absent"))
    with pytest.raises(full_run.LayerFailedError, match="bronze"):
        full_run.run_all(spark, invalid_sources, str(tmp_path), RUN_TIME)


def test_gold_accepts_custom_metrics(spark, run, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    source = run.layers["bronze"]
    silver.build_silver(
        store, source.table("customers"), source.table("orders"), RUN_TIME, False
    )
    snapshot = gold.run_gold(
        store,
        RUN_TIME,
        False,
        channels=lambda lines, _: lines.groupBy("channel").count(),
    )
    assert_rows_equal(snapshot.table("channels"), [("app", 10)])


def test_gold_preserves_decimal_precision(spark, tmp_path):
    raw_tables = {
        "raw_customers": [make_customer()],
        "raw_order_lines": [line(amount="9999999999999.4999")],
    }
    shop = ShopDataset(spark, write_raw_tables(tmp_path, **raw_tables))
    store = shop.new_store()
    silver.build_silver(
        store, shop.raw_customers, shop.raw_lines, RUN_TIME, validate=False
    )
    snapshot = gold.run_gold(store, RUN_TIME, further_metrics=False)
    report = read_text_output(reports.report_path(snapshot.folder, RUN_TIME, "txt"))
    assert report.count("₹9,999,999,999,999") == report.count("₹") == 4
    totals = gold.control_totals(snapshot).filter("table_name = 'monthly_trends'")
    assert str(totals.first().control_total) == "9999999999999.4999"


def test_cli_processes_bulk_exports_layer_by_layer(spark, sources, tmp_path, capsys):
    output_args = ["--output", str(tmp_path)]
    source_args = ["--customers", sources.customers, "--orders", sources.orders]
    cli.main(
        [
            "bronze",
            "--bulk",
            *source_args,
            *output_args,
            "--run-time",
            RUN_TIME.isoformat(),
        ]
    )
    cli.main(["silver", *output_args])
    capsys.readouterr()
    cli.main(["gold", "--kpis-only", *output_args])
    assert "38247.0" in capsys.readouterr().out
    query = "SELECT sum(total_amount) FROM silver_orders WHERE region = :region"
    cli.main(["sql", *output_args, query, "--param", "region", "North"])
    assert "35720.0000" in capsys.readouterr().out

    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for name, october_revenue in (
        ("first.xml", "22350.0000"),
        ("again.xml", "44700.0000"),
    ):
        shutil.copy(sources.orders, landing_dir / name)
        cli.main(
            ["stream", "monthly_trends", "--orders", str(landing_dir), *output_args]
        )
        assert october_revenue in capsys.readouterr().out


def test_cli_reports_dataframe_and_sql_kpi_mismatch_on_old_data(
    spark, sources, tmp_path, capsys
):
    source_args = ["--customers", sources.customers, "--orders", sources.orders]
    later_run_time = (RUN_TIME + timedelta(days=100)).isoformat()
    cli.main(
        [
            "run",
            "--kpis-only",
            *source_args,
            "--output",
            str(tmp_path),
            "--run-time",
            later_run_time,
        ]
    )
    assert capsys.readouterr().out.count("INCONSISTENT") == 1


@pytest.fixture(scope="module")
def unpacked_shop(small_shop, tmp_path_factory):
    """Build a dataset whose raw tables are parsed from `small_shop`'s source files without Spark."""
    return write_raw_tables(
        tmp_path_factory.mktemp("unpacked"),
        raw_customers=[
            make_customer(*row[2:]) for row in delivered_customers(small_shop)
        ],
        raw_order_lines=[line(*row[2:]) for row in delivered_lines(small_shop)],
    )


def test_streaming_layers_match_batch_run(spark, small_shop, tmp_path, monkeypatch):
    shop = ShopDataset(spark, small_shop)
    store = shop.new_store()
    bronze.run_bronze(store, shop.deliveries, RUN_TIME)
    lines, customers = map(
        silver.run_silver(store, RUN_TIME).table, ("orders", "customers")
    )

    job = FilesToGold(spark, str(tmp_path), run_time=RUN_TIME)
    landing_dir = str(tmp_path / "landing")
    files_df = union_feeds(*shop.deliveries)

    def process_available_files():
        job.start(
            read_parquet_stream(spark, landing_dir, files_df.schema)
        ).awaitTermination()

    for batch_index in range(2):
        files_df.filter(F.pmod(F.hash("file_name"), 2) == batch_index).write.parquet(
            landing_dir, "append"
        )
        if batch_index:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="outage"
            ):
                patch.setattr(
                    job.table, "replace", Mock(side_effect=OSError("made-up outage"))
                )
                process_available_files()
        process_available_files()
    assert_rows_equal(job.silver_customers().select(customers.columns), customers)
    assert_rows_equal(job.silver_orders.read().select(lines.columns), lines)
    assert_rows_equal(
        job.result(), reconciliation.stack_kpis(kpis.compute_kpis(lines, customers))
    )


def test_resumed_run_matches_uninterrupted_run(spark, small_shop, unpacked_shop):
    row_counts = sql_rows(unpacked_shop, "silver_layer_run")
    assert_rows_equal(
        runs.resume_stopped_run(spark, small_shop),
        [
            *(("bronze", row[0], row[1], True) for row in row_counts),
            *(("silver", row[0], row[4], False) for row in row_counts),
            *(
                ("gold", *row[:2], False)
                for row in sql_rows(unpacked_shop, "gold_layer_run")
            ),
        ],
    )


def test_bronze_snapshot_is_lossless(spark, awkward_shop):
    expected = []
    for name, source in (("customers", "raw_customers"), ("orders", "raw_order_lines")):
        for column, values in (
            pq.read_table(f"{awkward_shop}/{source}.parquet").to_pydict().items()
        ):
            strings = [value for value in values if isinstance(value, str)]
            total_length = sum(map(len, strings)) if strings else None
            expected.append(
                (name, column, len(values), values.count(None), total_length)
            )
    assert_rows_equal(ingestion.parquet_snapshot(spark, awkward_shop), expected)
