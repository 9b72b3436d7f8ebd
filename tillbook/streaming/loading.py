"""Streaming jobs that load the bronze, silver and customer tables."""

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tillbook.operators import cleaning, enrichment
from tillbook.plans.incremental import CustomerTable
from tillbook.schema import ORDER_FIELDS
from tillbook.sources import deliveries
from tillbook.sources.deliveries import ORDER_FEED, Feed
from tillbook.storage.batch_tables import BatchTable
from tillbook.streaming.job import (
    BATCH_TIME,
    ROCKSDB_STATE_SETTINGS,
    SalesJob,
    StreamJob,
    is_new_in_batch,
)


@dataclass
class FileIngest(StreamJob):
    """Ingest files into bronze. Rejected files are logged in `verdicts` without failing the job.

    A zero-byte file triggers a batch but produces no row. Set `inbox` to the landing directory to
    log those files as well.
    """

    feed: Feed = ORDER_FEED
    inbox: str | None = None

    table_name = "bronze"

    @property
    def verdicts(self) -> BatchTable:
        """Audit table with one row per delivered file: its load status and any rejection reason."""
        return self.side_table("files")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the new files once, then append their load statuses and bronze records."""
        if self.inbox:
            batch = batch.unionByName(self._new_empty_files(), allowMissingColumns=True)
        parsed = deliveries.parse_deliveries(batch, self.feed).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            self.verdicts.append(batch_id, deliveries.file_verdicts(parsed, self.feed))
            self.table.append(
                batch_id, deliveries.build_bronze_records(parsed, self.feed)
            )
        finally:
            parsed.unpersist()

    def _new_empty_files(self) -> DataFrame:
        empty_files = deliveries.list_empty_files(self.spark, self.inbox)
        if not self.verdicts.exists():
            return empty_files
        return empty_files.join(self.verdicts.read(), "file_name", "left_anti")


class SilverOrders(SalesJob):
    """Load raw lines into the silver orders table, routing rejected lines to `quarantine`."""

    table_name = "silver_orders"

    @property
    def quarantine(self) -> BatchTable:
        """Table of rejected lines in their raw form, with the rejection reason."""
        return self.side_table("quarantine")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append valid lines to silver and rejected lines to the quarantine table."""
        enriched = enrichment.enrich_orders(
            self.clean_lines(batch), self.customers, self.now
        )
        self.quarantine.append(batch_id, cleaning.rejected_order_lines(batch, self.now))
        self.table.append(batch_id, enriched.drop("_ingestion_timestamp", BATCH_TIME))


class DistinctLines(StreamJob):
    """Deduplicate cleaned order lines across batches, however late a duplicate arrives."""

    table_name = "distinct_lines"
    settings = ROCKSDB_STATE_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Clean the order lines and drop duplicates."""
        grouped_lines = self.clean_lines(stream).groupBy(*ORDER_FIELDS)
        return (
            grouped_lines.agg(is_new_in_batch().alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append the new lines."""
        self.table.append(batch_id, batch)


@dataclass
class CustomerUpserts(StreamJob):
    """Upsert possibly out-of-order updates into the cleaned customer snapshot, `register`."""

    register: DataFrame

    table_name = "customers"

    def __post_init__(self) -> None:
        self._customers = CustomerTable(self.spark, f"{self.folder}/{self.table_name}")
        self._customers.start_from(self.register)
        self.table = self._customers.table

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the latest update for each customer in the batch."""
        self._customers.merge(batch_id, batch)
