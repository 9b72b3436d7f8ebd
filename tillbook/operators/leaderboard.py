"""Daily history of the top-spender ranking over a rolling window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_date
from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.kpis import RECENT_DAYS, TOP_COUNT
from tillbook.operators.totals import silver_totals
from tillbook.storage.scratch import checkpoint


def daily_top_spenders(
    lines: DataFrame,
    customers: DataFrame,
    days: int = RECENT_DAYS,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Return the top mobile numbers by trailing `days`-day spend for each date with sales.

    Exploding every purchase to all the dates it contributes to would multiply the data by `days`.
    Instead, each number's rolling spend is represented as constant-value intervals, and only those
    that reach a lower bound on the top-N cutoff are exploded by date. The size of both broadcast
    tables is bounded by the date range.
    """
    dated_lines = lines.withColumn(
        "day", F.unix_date(utc_date(F.col("order_date_time")))
    )
    totals = silver_totals(dated_lines, customers, "mobile_number", "day")
    daily_spend = checkpoint(totals.select("mobile_number", "day", "revenue"))

    block_days = max(days // 2, 1)
    block_start = (F.col("block") * block_days).cast("int")
    blocks = F.sequence(
        _block_index("first_day", block_days), _block_index("last_day", block_days)
    )
    days_in_block = F.sequence(
        F.greatest("first_day", block_start),
        F.least("last_day", block_start + block_days - 1),
    )
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("recent_spend"), "mobile_number"
    )
    return (
        _rolling_spend_intervals(daily_spend, days)
        .withColumn("block", F.explode(blocks))
        .join(
            F.broadcast(
                _compute_pruning_thresholds(daily_spend, days, block_days, count)
            ),
            "block",
            "left",
        )
        .filter(F.col("recent_spend") >= coalesce_zero("bar"))
        .withColumn("day", F.explode(days_in_block))
        .join(F.broadcast(daily_spend.select("day").distinct()), "day", "left_semi")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= count)
        .select(
            F.date_from_unix_date("day").alias("as_of_date"),
            "position",
            "mobile_number",
            "recent_spend",
        )
    )


def _block_index(day_column: str, block_days: int) -> Column:
    return F.floor(F.col(day_column) / block_days)


def _rolling_spend_intervals(daily_spend: DataFrame, days: int) -> DataFrame:
    """Return each number's [`first_day`, `last_day`] intervals of constant, positive spend."""
    entry_delta = F.struct("day", F.col("revenue").alias("change"))
    expiry_delta = F.struct(
        (F.col("day") + days).alias("day"), (-F.col("revenue")).alias("change")
    )
    # Each mobile number has at most two deltas per day, so window partitions stay small.
    mobile_window = Window.partitionBy("mobile_number").orderBy("day")
    return (
        daily_spend.select(
            "mobile_number", F.inline(F.array(entry_delta, expiry_delta))
        )
        .select(
            "mobile_number",
            F.col("day").alias("first_day"),
            (F.lead("day").over(mobile_window) - 1).alias("last_day"),
            F.sum("change").over(mobile_window).alias("recent_spend"),
        )
        .filter((F.col("recent_spend") > 0) & (F.col("first_day") <= F.col("last_day")))
    )


def _compute_pruning_thresholds(
    daily_spend: DataFrame, days: int, block_days: int, count: int
) -> DataFrame:
    """Compute a spend threshold per date block that at least `count` numbers reach on every date.

    Blocks are half a window long, so each date's window fully contains the preceding block. The
    `count`-th highest spend in that block alone is therefore a valid lower bound.
    """
    block_offset = 1 if days > 1 else 0
    rank_window = Window.partitionBy("block").orderBy(F.desc("bar"))
    return (
        daily_spend.groupBy(
            "mobile_number",
            (_block_index("day", block_days) + block_offset).alias("block"),
        )
        .agg(F.sum("revenue").alias("bar"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == count)
        .select("block", "bar")
    )
