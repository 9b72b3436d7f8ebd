"""The persistent silver orders table, with support for appends, restatement and compaction."""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_month
from tillbook.functions.text import named
from tillbook.operators.enrichment import CUSTOMER_ATTRIBUTES, add_customer_context
from tillbook.operators.history import changed_numbers
from tillbook.scaling.joins import broadcast_if_few, split_by_key_bitmap, skew_join
from tillbook.storage.batch_tables import BATCH, PART, BatchTable
from tillbook.storage.scratch import materialize

TARGET_FILE_BYTES = 128 * 2**20

# Prefix of load-date partitions, which can contain order lines from any month.
_LOAD_PARTITION_PREFIX = "loaded-"
_REPEATS_PER_ROW = 10_000


class SilverOrdersTable:
    """Silver order lines, partitioned by month, or by load date until they are compacted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._batches = BatchTable(spark, folder, part=_order_month())

    def append(
        self,
        batch_id: int,
        orders: DataFrame,
        load_date: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Append lines idempotently. If given, the `load_date` column sets the partition and is dropped.

        Set `arranged` if the rows are already clustered by partition.
        """
        if load_date:
            orders = orders.withColumn(
                PART, F.concat(F.lit(_LOAD_PARTITION_PREFIX), load_date)
            ).drop(load_date)
        self._batches.append(batch_id, orders, arranged=arranged)

    def read(self, month: str | None = None) -> DataFrame:
        """Read all lines, or one month (yyyy-MM) from its own and any uncompacted partitions."""
        if month is None:
            return self._batches.read()
        candidates = self._batches.read(
            lambda partition: partition == month
            or partition.startswith(_LOAD_PARTITION_PREFIX)
        )
        return candidates.filter(_order_month() == month)

    def files(self) -> DataFrame:
        """Return one (month, part, file, file_bytes, lines) row per data file and order month."""
        return (
            self._batches.read_located()
            .select(_order_month(), PART, "_metadata.file_path", "_metadata.file_size")
            .toDF("month", "part", "file", "file_bytes")
            .groupBy("month", "part", "file", "file_bytes")
            .agg(F.count("*").alias("lines"))
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact load-date partitions and fragmented months into single-month files.

        Each pass is atomic. Small files overestimate the compacted size, so a second pass may be
        needed. This is a no-op if the table is already compacted.
        """
        while months_to_compact := self._untidy_months(target_bytes):
            partitions = {
                partition for row in months_to_compact for partition in row.parts
            }
            file_counts = [ceil(row.bytes / target_bytes) for row in months_to_compact]
            month_index = (
                F.array_position(
                    F.lit([row.month for row in months_to_compact]), F.col(PART)
                )
                - 1
            )
            file_offset = F.lit([0, *accumulate(file_counts)])[month_index]
            file_count = F.lit(file_counts)[month_index]
            row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
            # Use one task per output file. Hash partitioning would assign some tasks several files.
            repartitioned = (
                self._batches.read_located(partitions.__contains__)
                .withColumns({PART: _order_month(), "_origin": row_hash})
                .withColumn(
                    "_file", (file_offset + F.pmod("_origin", file_count)).cast("int")
                )
                .drop("_origin")
                .repartitionById(sum(file_counts), "_file")
            )
            self._batches.rearrange(
                repartitioned.drop("_file"), partitions.__contains__
            )

    def restate(self, batch_id: int, before: DataFrame, after: DataFrame) -> DataFrame:
        """Re-enrich order lines with the silver customers in `after` instead of those in `before`.

        Only partitions containing a changed mobile number are rewritten, and nearly all of their
        other lines are copied without a shuffle. Idempotent per batch. Returns the lines of the
        changed numbers as they were before the customer join.
        """
        changed_keys = materialize(changed_numbers(before, after), "changed_numbers")
        hinted_keys = broadcast_if_few(changed_keys)
        stored = self._batches.read_located(before=batch_id).drop(BATCH)
        candidates, _ = split_by_key_bitmap(stored, changed_keys, "mobile_number")
        affected_lines = materialize(
            _undo_customer_join(skew_join(candidates, hinted_keys, "mobile_number")),
            "restated",
        )
        partitions = {
            partition
            for (partition,) in affected_lines.select(PART).distinct().collect()
        }
        partition_lines = self._batches.read_located(
            partitions.__contains__, before=batch_id
        ).drop(BATCH)
        candidates, unaffected_lines = split_by_key_bitmap(
            partition_lines, changed_keys, "mobile_number"
        )
        false_positives = skew_join(
            candidates, hinted_keys, "mobile_number", "left_anti"
        )
        rebalanced = false_positives.unionByName(
            add_customer_context(affected_lines, after)
        ).hint("rebalance", PART)
        restated = unaffected_lines.unionByName(rebalanced)
        self._batches.replace(
            batch_id, restated, partitions.__contains__, arranged=True
        )
        return affected_lines.drop(PART)

    def _untidy_months(self, target_bytes: int) -> list:
        """Return each month that needs compaction, with its partitions and estimated bytes."""
        files = materialize(self.files(), "files")
        file_line_counts = files.groupBy("file").agg(F.sum("lines").alias("file_lines"))
        files_by_month = files.join(file_line_counts, "file").groupBy("month")
        month_bytes = F.sum(
            F.col("file_bytes") * (F.col("lines") / F.col("file_lines"))
        )
        is_fragmented = F.count("*") > 1 + 2 * month_bytes / target_bytes
        summary = files_by_month.agg(
            F.collect_set("part").alias("parts"),
            month_bytes.alias("bytes"),
            (
                is_fragmented
                | F.bool_or(F.col("part").startswith(_LOAD_PARTITION_PREFIX))
            ).alias("untidy"),
        )
        return summary.filter("untidy").collect()


def _order_month() -> Column:
    return utc_month(F.col("order_date_time"))


def _undo_customer_join(orders: DataFrame) -> DataFrame:
    """Drop the customer columns and reverse the join fan-out of `_customers` rows per line."""
    name_pairs = ((name, f"{name}_customer") for name in CUSTOMER_ATTRIBUTES)
    customer_columns = [
        suffixed if suffixed in orders.columns else name
        for name, suffixed in name_pairs
    ]
    line_columns = orders.drop(*customer_columns, "_customers").columns
    original_count = F.call_function(
        "div", F.count("*"), F.greatest(F.max("_customers"), F.lit(1))
    )
    # Explode in two steps to bound the array size for heavily duplicated lines.
    chunk_start = F.col("_first")
    total = F.col("_repeats")
    chunk_end = F.least(chunk_start + _REPEATS_PER_ROW - 1, total)
    return (
        orders.groupBy(*map(named, line_columns))
        .agg(original_count.alias("_repeats"))
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), total, F.lit(_REPEATS_PER_ROW)))
        )
        .withColumn("_copy", F.explode(F.sequence(chunk_start, chunk_end)))
        .drop("_repeats", "_first", "_copy")
    )
