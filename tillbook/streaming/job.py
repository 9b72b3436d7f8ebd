"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import timestamp_literal
from tillbook.operators.cleaning import clean_orders
from tillbook.operators.totals import sharing_customers
from tillbook.session import session_settings
from tillbook.storage.batch_tables import BatchTable, MergeFunction, KeyedTable
from tillbook.storage.scratch import materialize

# Micro-batch start time, added to every input row. A retried batch gets the same timestamp.
BATCH_TIME = "_batch_time"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Order lines can arrive months late and must still be counted, so no job uses a watermark.
# Unbounded state is kept on disk in RocksDB rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def is_new_in_batch() -> Column:
    """Return a streaming aggregate that is true if the group first appeared in the current batch.

    Unlike `dropDuplicates`, partial aggregation collapses heavy duplication before the shuffle.
    """
    return F.min(BATCH_TIME) == F.max(BATCH_TIME)


@dataclass
class StreamJob(ABC):
    """A streaming query that maintains a table, with its checkpoint and data under one folder.

    Restart a job on the same folder to resume it. Spark retries the in-flight batch, and the
    tables use the batch id to skip writes that are already committed.

    Order lines timestamped after `run_time` are treated as future-dated. If it is not set, each
    batch uses its own start time.

    `state_partitions` is the number of state store partitions and defaults to the session's
    shuffle partitions. It cannot change after the first start, so size it for expected growth.
    """

    spark: SparkSession
    folder: str
    run_time: datetime | None = field(default=None, kw_only=True)
    state_partitions: int | None = field(default=None, kw_only=True)

    table_name: ClassVar[str]
    # Key columns for upserts. If empty, the table is written in whole batches instead.
    keys: ClassVar[tuple[str, ...]] = ()
    # Custom function to merge the versions of a key. By default the latest version is kept.
    fold: ClassVar[MergeFunction | None] = None
    settings: ClassVar[dict[str, str]] = {}

    @cached_property
    def table(self) -> BatchTable | KeyedTable:
        """The job's main table, which `write_batch` must write last."""
        folder = f"{self.folder}/{self.table_name}"
        if self.keys:
            return KeyedTable(self.spark, folder, self.keys, fold=type(self).fold)
        return BatchTable(self.spark, folder)

    def side_table(self, name: str, **table_options) -> BatchTable:
        """Return an auxiliary table in the job's folder, passing `table_options` to `BatchTable`."""
        return BatchTable(self.spark, f"{self.folder}/{name}", **table_options)

    @property
    def now(self) -> Column:
        """The cutoff after which an order line is considered future-dated."""
        return timestamp_literal(self.run_time or F.col(BATCH_TIME))

    def clean_lines(self, raw_df: DataFrame) -> DataFrame:
        """Clean the order lines of a stream or batch, keeping their ingestion and batch times."""
        return clean_orders(raw_df, self.now, keep=["_ingestion_timestamp", BATCH_TIME])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    def result(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        return self.table.read()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as "5 minutes"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df.withColumn(BATCH_TIME, F.current_timestamp()))
            .writeStream.outputMode("update")
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        # A streaming query copies the session config when it starts.
        with _start_lock, session_settings(self.spark, self._default_settings()):
            return writer.foreachBatch(self._on_batch).start()

    def _default_settings(self) -> dict[str, str]:
        """Return the job defaults not already set on the session, plus any `state_partitions`."""
        defaults = {
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            **self.settings,
        }
        overrides = {
            key: defaults[key] for key in defaults if not self.spark.conf.get(key, None)
        }
        if self.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return overrides

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.is_loaded(batch_id):
            # A retried batch must still be fully evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        # Streaming disables adaptive query execution, but the batch's joins need it to handle skew.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.write_batch(batch_df, batch_id)


@dataclass
class SalesJob(StreamJob):
    """A job that joins order lines to the silver `customers`. Materialize them, as every batch reads them."""

    customers: DataFrame

    @cached_property
    def sharing_customers(self) -> DataFrame:
        """A reduced, materialized customer lookup for batches that need no names or regions."""
        return materialize(sharing_customers(self.customers), "sharing_customers")
