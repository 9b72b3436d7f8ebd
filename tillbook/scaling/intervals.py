"""Point-in-time lookups that avoid a per-key cross join between rows and intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scaling.windows import (
    group_sum,
    previous_non_null,
    apply_window_functions,
    running_sum,
    slice_groups,
)
from tillbook.storage.scratch import checkpoint


def build_min_value_timeline(intervals: DataFrame, key: str) -> DataFrame:
    """Flatten overlapping intervals into a timeline of the minimum active value.

    `intervals` has the key, `start` < `end` (exclusive) and a `value` that is unique within the
    key. The result has (key, time, value): the value applies from that time until the key's next
    row, and is null where no interval is active.

    The endpoints of a key's n intervals are numbered in time order. As in a segment tree, each
    interval assigns its value to the aligned blocks of 1, 2, 4, ... positions that cover it, and
    each position takes the minimum over the blocks containing it. This produces O(n log n) rows,
    whereas comparing intervals pairwise would produce O(n^2).
    """
    endpoints = intervals.select(
        key, "value", F.explode(F.array("start", "end")).alias("time")
    )
    endpoints = apply_window_functions(
        slice_groups(endpoints, [key], ["time", "value"]),
        [key],
        position=running_sum(F.lit(1)),
        positions=group_sum(F.lit(1)),
    )
    endpoints = checkpoint(
        endpoints.select(key, "value", "time", "position", "positions")
    )

    first_block = _block_index(F.col("first") - 1) + 1
    last_block = _block_index(F.col("after")) - 1
    block_minimums = (
        endpoints.groupBy(key, "value")
        .agg(F.min("position").alias("first"), F.max("position").alias("after"))
        .withColumn("level", _explode_levels(F.col("after") - F.col("first")))
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy(key, "level", "block")
        .agg(F.min("value").alias("value"))
    )
    return (
        endpoints.groupBy(key, "time")
        .agg(F.max("position").alias("position"), F.max("positions").alias("positions"))
        .withColumn("level", _explode_levels(F.col("positions") - 1))
        .withColumn("block", _block_index(F.col("position")))
        .join(block_minimums, [key, "level", "block"], "left")
        .groupBy(key, "time")
        .agg(F.min("value").alias("value"))
    )


def _explode_levels(length: Column) -> Column:
    """Generate one row for each level whose block size, 2^level, is at most `length`."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1))


def _block_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("level"))


def as_of_join(
    df: DataFrame, timeline: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Join each row to the latest non-null timeline value for its key at or before its time.

    Both sides are unioned and sorted once, and a hot key is spread across many tasks. Rows with
    the same key and time stay in one partition, so pre-aggregate them if there can be very many.
    """
    changes = timeline.select(key, time_col, value_col, F.lit(False).alias("_is_row"))
    combined_df = df.withColumn("_is_row", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    sliced_df = slice_groups(combined_df, [key], [time_col, "_is_row"])
    filled_df = apply_window_functions(
        sliced_df, [key], **{value_col: previous_non_null(F.col(value_col))}
    )
    return filled_df.filter("_is_row").select(*df.columns, value_col)
