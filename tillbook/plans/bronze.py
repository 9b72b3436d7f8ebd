"""Bronze layer: source records stored as raw strings with lineage metadata."""

from datetime import datetime
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillbook.scaling.joins import union_all
from tillbook.session import run_concurrently
from tillbook.sources import deliveries, exports
from tillbook.sources.deliveries import CUSTOMER_FEED, ORDER_FEED, Feed
from tillbook.storage.snapshots import Snapshot, SnapshotDraft, SnapshotStore

LAYER = "bronze"


class Deliveries(NamedTuple):
    """Files accepted or rejected individually, as a path or a DataFrame with one row per file."""

    customers: DataFrame | str
    orders: DataFrame | str


class BulkExports(NamedTuple):
    """Paths to a customer CSV export and an order XML export of any size; see `sources.exports`."""

    customers: str
    orders: str
    splittable: bool = False


Sources = Deliveries | BulkExports


def _load_deliveries(spark: SparkSession, source: DataFrame | str | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if not source:
        raise ValueError(
            "The bronze layer needs both the customer and the order source"
        )
    return deliveries.read_deliveries(spark, source)


def ingest_feed(draft: SnapshotDraft, files: DataFrame, feed: Feed) -> DataFrame:
    """Write a feed's records and per-file validation results, and return the written records.

    A malformed or incomplete file is reported in `<dataset>_files` and does not affect other files.
    """
    parsed = deliveries.parse_deliveries(files, feed).persist(StorageLevel.DISK_ONLY)
    try:
        records = draft.write(
            feed.dataset, deliveries.build_bronze_records(parsed, feed, draft.run_time)
        )
        draft.write(f"{feed.dataset}_files", deliveries.file_verdicts(parsed, feed))
    finally:
        parsed.unpersist()
    return records


def run_bronze(store: SnapshotStore, sources: Sources, run_time: datetime) -> Snapshot:
    """Ingest both sources into a new bronze snapshot. Raises if either source is missing."""
    if isinstance(sources, BulkExports):
        spark = store.spark
        splittable = sources.splittable
        customers = exports.load_customer_export(
            spark, sources.customers, run_time, splittable
        )
        lines = exports.load_order_export(spark, sources.orders, run_time, splittable)
        return write_bronze(store, customers, lines, run_time)

    customer_files, order_files = (
        _load_deliveries(store.spark, source) for source in sources
    )
    draft = store.begin(LAYER, run_time)
    run_concurrently(
        store.spark,
        lambda: ingest_feed(draft, customer_files, CUSTOMER_FEED),
        lambda: ingest_feed(draft, order_files, ORDER_FEED),
    )
    return draft.commit()


def write_bronze(
    store: SnapshotStore,
    raw_customers: DataFrame,
    raw_lines: DataFrame,
    run_time: datetime,
) -> Snapshot:
    """Write already loaded records, such as bulk exports, as a bronze snapshot."""
    draft = store.begin(LAYER, run_time)
    run_concurrently(
        store.spark,
        lambda: draft.write("customers", raw_customers),
        lambda: draft.write("orders", raw_lines),
    )
    return draft.commit()


def delivery_report(bronze: Snapshot) -> DataFrame:
    """Report the validation result and ingested records for every file passed to `run_bronze`."""
    return union_all(
        deliveries.build_file_report(
            bronze.table(f"{feed.dataset}_files"), bronze.table(feed.dataset)
        )
        for feed in (CUSTOMER_FEED, ORDER_FEED)
    )
