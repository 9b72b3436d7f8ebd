"""Tests that streaming jobs stay correct under out-of-order input and crashes around commits."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.shops import (
    RUN_TIME,
    make_arrow_table,
    cleaned_customers,
    make_customer,
    line,
    make_order_xml,
)
from tillbook import schema
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.queries import ingestion, streams
from tillbook.queries.shop import ShopDataset
from tillbook.session import session_settings
from tillbook.storage import files
from tillbook.storage.batch_tables import BatchTable
from tillbook.streaming import kpis, loading
from tillbook.streaming.arrivals import read_file_stream, read_parquet_stream
from tillbook.streaming.job import SalesJob


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamFeeder:
    """Writes raw table rows to a landing directory and runs a streaming job over them."""

    def __init__(self, job, folder, table="raw_order_lines"):
        self.job = job
        self.table = table
        self.landing = folder / "landing"
        self.landing.mkdir()

    def land(self, rows):
        temp_path = self.landing / ".draft"
        pq.write_table(make_arrow_table(self.table, rows), temp_path)
        temp_path.rename(self.landing / f"{len(list(self.landing.iterdir()))}.parquet")

    def stream(self):
        return read_parquet_stream(
            self.job.spark, str(self.landing), schema.TABLE_SCHEMAS[self.table]
        )

    def catch_up(self):
        self.job.start(self.stream()).awaitTermination()

    def crash(self, monkeypatch, after_recording: bool):
        """Fail the job just before or just after its main table commits the batch."""
        write_json = files.write_json

        def failing_write_json(spark, path, *args):
            is_main_commit = f"/{self.job.table_name}/_loaded/" in path
            if after_recording or not is_main_commit:
                write_json(spark, path, *args)
            if is_main_commit:
                raise OSError("made-up outage")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(files, "write_json", failing_write_json)
            self.catch_up()

    def feed_roughly(self, data_dir, monkeypatch):
        rows = pq.read_table(f"{data_dir}/{self.table}.parquet").to_pylist()
        random.Random(1).shuffle(rows)
        for batch_index in range(3):
            self.land(rows[batch_index::3])
            if batch_index < 2:
                self.crash(monkeypatch, after_recording=batch_index == 0)
            self.catch_up()


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (loading.SilverOrders, "silver_orders"),
        (loading.DistinctLines, "distinct_lines"),
        (kpis.MonthlyTrends, "monthly_trends"),
        (kpis.DailyRegionalRevenue, "daily_revenue_with_late_lines"),
        (kpis.TopCustomers, "top_customers_30d"),
        (kpis.RepeatCustomers, "repeat_buyers_since"),
        (kpis.CustomerLifetime, "customer_lifetime"),
        (kpis.QualityMonitor, "feed_health"),
    ],
)
def test_order_line_jobs_handle_out_of_order_input_and_crashes(
    spark, awkward_shop, tmp_path, monkeypatch, job_type, expected
):
    needs_customers = issubclass(job_type, SalesJob)
    customer_args = (
        [ShopDataset(spark, awkward_shop).silver_customers] if needs_customers else []
    )
    job = job_type(spark, str(tmp_path), *customer_args, run_time=RUN_TIME)
    StreamFeeder(job, tmp_path).feed_roughly(awkward_shop, monkeypatch)
    assert_matches_sql(
        cast_decimals_to_double(job.result(), keep=schema.ORDER_FIELDS),
        awkward_shop,
        expected,
    )
    if job_type is loading.SilverOrders:
        columns = ["_source_file", "_xml_order_index", *schema.ORDER_FIELDS, "reason"]
        assert_matches_sql(
            job.quarantine.read()[columns], awkward_shop, "rejected_order_lines"
        )


def test_customer_upserts_handle_out_of_order_input_and_crashes(
    spark, awkward_shop, tmp_path, monkeypatch
):
    job = loading.CustomerUpserts(
        spark, str(tmp_path), ShopDataset(spark, awkward_shop).customers
    )
    StreamFeeder(job, tmp_path, "customer_updates").feed_roughly(
        awkward_shop, monkeypatch
    )
    assert_matches_sql(job.result(), awkward_shop, "current_customers")


def test_top_customers_tracks_sliding_window_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(kpis, "COMPACT_AFTER", 2)
    customers_df = cleaned_customers(spark, [make_customer()])
    feeder = StreamFeeder(
        kpis.TopCustomers(spark, str(tmp_path), customers_df, run_time=RUN_TIME),
        tmp_path,
    )
    steps = [
        (line(time="2099-01-01"), []),
        (line(time="2025-03-01", amount="1"), [("Ana Vel", 1)]),
        (line(time="2025-02-01", amount="10"), [("Ana Vel", 11)]),
        (line(time="2025-03-31", amount="100"), [("Ana Vel", 101)]),
        (line(time="2025-02-28", amount="1000"), [("Ana Vel", 101)]),
    ]
    for new_line, expected in steps:
        feeder.land([new_line])
        feeder.catch_up()
        assert_rows_equal(feeder.job.result(), expected)


def parts_read_by_next_batch(feeder, monkeypatch) -> dict[str, set[str]]:
    """Run the job on pending input and return the partitions it reads, keyed by table name."""
    original_scan = BatchTable._scan
    partitions_by_table = defaultdict(set)

    def scan_spy(table, record, loads):
        partitions_by_table[table.folder.rsplit("/")[-1]].update(
            part for load in loads for part in load.parts
        )
        return original_scan(table, record, loads)

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_scan", scan_spy)
        feeder.catch_up()
    return partitions_by_table


def test_small_batch_reads_only_required_day_partitions(spark, tmp_path, monkeypatch):
    job = kpis.TopCustomers(
        spark, str(tmp_path), cleaned_customers(spark, [make_customer()])
    )
    feeder = StreamFeeder(job, tmp_path)
    timestamps = (datetime(1970, 1, 1) + timedelta(hours=6 * n) for n in range(4 * 40))
    feeder.land([line(time=time.isoformat(), amount="1") for time in timestamps])
    feeder.catch_up()
    feeder.land([line(time="1970-02-12T09:00", amount="1")])
    partitions_read = parts_read_by_next_batch(feeder, monkeypatch)
    assert partitions_read["recent_lines"] == {"12"}
    assert partitions_read["daily_spend"] == set(map(str, [*range(13, 40), 42]))
    assert_rows_equal(job.result(), [("Ana Vel", 2 + 4 * 27 + 1)])


def test_repeat_customers_batch_reads_no_stored_partitions(
    spark, tmp_path, monkeypatch
):
    feeder = StreamFeeder(
        kpis.RepeatCustomers(spark, str(tmp_path), state_partitions=3), tmp_path
    )
    for order_id in ("O1", "O2"):
        feeder.land([line(order_id)])
        assert not parts_read_by_next_batch(feeder, monkeypatch)
    assert feeder.job.result().first().number_of_orders == 2
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3


def test_running_job_validates_each_batch_against_its_processing_time(spark, tmp_path):
    job = loading.SilverOrders(spark, str(tmp_path), cleaned_customers(spark, []))
    feeder = StreamFeeder(job, tmp_path)
    query = job.start(feeder.stream(), every="1 second")
    try:
        now = datetime.now(UTC)
        tomorrow = now + timedelta(days=1)
        feeder.land(
            [
                line("now", time=now.isoformat()),
                line("later", time=tomorrow.isoformat()),
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result().select("order_id"), [("now",)])
    assert_rows_equal(
        job.quarantine.read().select("order_id", "reason"), [("later", "future_time")]
    )


def test_landed_files_are_ingested_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = loading.FileIngest(spark, str(tmp_path / "job"), inbox=str(inbox))
    valid_xml = make_order_xml([line()])
    for batch in (
        {"a.xml": valid_xml, "cut.xml": valid_xml[:20]},
        {"empty.xml": ""},
        {"again.xml": valid_xml},
        {},
    ):
        for name, text in batch.items():
            (inbox / name).write_text(text)
        job.start(read_file_stream(spark, str(inbox))).awaitTermination()
    assert_rows_equal(job.result().select("order_id"), [("O1",)] * 2)
    assert_rows_equal(
        job.verdicts.read().select("status"), [("loaded",), ("malformed",)] * 2
    )


def test_streaming_ingest_matches_batch_ingest(spark, small_shop):
    batch_df = ingestion.bronze_orders_ingest(spark, small_shop).drop(
        "_ingestion_timestamp"
    )
    deliveries_df = ShopDataset(spark, small_shop).table("order_xml_files")
    expected_df = batch_df.join(
        deliveries_df, batch_df["_source_file"] == deliveries_df["file_name"]
    )
    streamed_df = streams.stream_order_file_ingest(spark, small_shop)
    assert_rows_equal(
        streamed_df, expected_df.select(*batch_df.columns, "delivered_at")
    )
