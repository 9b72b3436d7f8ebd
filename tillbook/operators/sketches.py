"""Approximate aggregations using fixed-size sketches, for when exact ones shuffle too much data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_month
from tillbook.operators.totals import ALL, WEIGHT_COLUMN, UNMATCHED, weighted_lines
from tillbook.session import session_settings
from tillbook.storage.scratch import write_table

# 2^14 registers: 16 kB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# Groups a task may aggregate in memory: 56 years of months for six regions, in at most 134 MB.
MAX_IN_MEMORY_GROUPS = 4096
# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
MAX_TRACKED_KEYS = 10_000
# Sketches from the scan tasks are merged in two stages, so that no single task receives them all.
NUM_MERGE_BUCKETS = 1000


def build_activity_sketches(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of buyers and orders per month and region."""

    def hll_sketch(column: str) -> Column:
        return F.hll_sketch_agg(F.nullif(column, F.lit("")), HLL_PRECISION)

    return (
        weighted_lines(lines, customers, by_region=True)
        .groupBy(
            utc_month(F.col("order_date_time")).alias("month"),
            F.coalesce("region", F.lit(UNMATCHED)).alias("region"),
        )
        .agg(
            F.sum(WEIGHT_COLUMN).alias("line_count"),
            hll_sketch("mobile_number").alias("buyers"),
            hll_sketch("order_id").alias("orders"),
        )
    )


def write_activity_sketches(sketches: DataFrame, folder: str) -> DataFrame:
    """Write the output of `build_activity_sketches` to a new table, using bounded memory.

    By default, a task falls back to sort-based aggregation after 128 groups (less than two years
    of data) and sorts all its remaining lines, including those of the hottest key. The small output
    is written sorted, since estimates depend slightly on the order in which sketches are merged.
    """
    conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            MAX_IN_MEMORY_GROUPS
        )
    }
    with session_settings(sketches.sparkSession, conf):
        return write_table(sketches.sortWithinPartitions("month", "region"), folder)


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders per month, year and all time from activity sketches."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit(ALL))
    return (
        sketches.withColumn("period", F.explode(periods))
        .withColumn("region", F.explode(F.array("region", F.lit(ALL))))
        .groupBy("period", "region")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def find_heavy_hitters(
    lines: DataFrame,
    columns: tuple[str, ...] = ("mobile_number", "sku_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find each column's values that occur in at least `min_share` of the lines, in a single scan.

    The threshold is 10% below `min_share`, so that sketch error cannot cause false negatives.
    """
    threshold = min_share * 0.9
    k = math.ceil(1 / threshold) + 1
    max_tracked = F.lit(max(MAX_TRACKED_KEYS, 40 * k))
    sketches = (
        F.call_function("approx_top_k_accumulate", c, max_tracked).alias(c)
        for c in columns
    )
    merged = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    top_k = F.call_function("approx_top_k_estimate", merged, F.lit(k))
    return (
        lines.withColumn("_merger", F.pmod(F.spark_partition_id(), NUM_MERGE_BUCKETS))
        .groupBy("_merger")
        .agg(F.count("*").alias("lines"), *sketches)
        .unpivot("lines", list(columns), "dimension", "sketch")
        .groupBy("dimension")
        .agg(top_k.alias("top"), F.sum("lines").alias("total_lines"))
        .select(
            "dimension",
            F.inline("top").alias("key_value", "approx_lines"),
            "total_lines",
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("approx_lines") >= F.col("total_lines") * threshold)
    )


def order_value_quantiles(
    headers: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of the order amount per month and overall (period ALL).

    For n orders, the rank error is at most n / `accuracy`.
    """
    quantiles = F.percentile_approx(
        F.col("order_amount").cast("double"), [p / 100 for p in percentiles], accuracy
    )
    periods = F.array(utc_month(F.col("order_date_time")), F.lit(ALL))
    return (
        headers.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )
