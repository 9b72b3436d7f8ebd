"""Buyer lifetime value and spend segmentation. Buyers are identified by mobile number."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import elapsed_days, utc_date
from tillbook.functions.numbers import coalesce_zero, safe_divide
from tillbook.operators.kpis import join_customer_details
from tillbook.operators.totals import silver_totals
from tillbook.scaling.ranks import rank_distinct_values
from tillbook.storage.scratch import checkpoint

# Minimum spend percentile for each segment. Buyers below all of them get LOWEST_SEGMENT.
SEGMENT_PERCENTILES = {"VIP": 80, "Regular": 50, "Occasional": 20}
LOWEST_SEGMENT = "New"
INACTIVE = "Inactive"


def select_lifetime_columns(totals: DataFrame) -> DataFrame:
    """Derive the lifetime value columns from `silver_totals` grouped by mobile number."""
    return totals.select(
        "mobile_number",
        F.col("revenue").alias("total_spent"),
        safe_divide(F.col("revenue"), F.col("line_count")).alias("avg_order_value"),
        F.col("line_count").alias("order_count"),
        "first_order",
        "last_order",
        elapsed_days(F.col("first_order"), F.col("last_order")).alias(
            "customer_lifetime_days"
        ),
    )


def customer_lifetime(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute total spend, average amount and first and last order time per buyer.

    Note that `order_count` counts order lines, not distinct orders.
    """
    return select_lifetime_columns(silver_totals(lines, customers, "mobile_number"))


def _assign_segment(spend: Column, thresholds: Mapping[str, Column]) -> Column:
    cases = (F.when(spend >= thresholds[name], name) for name in SEGMENT_PERCENTILES)
    return F.coalesce(*cases, F.lit(LOWEST_SEGMENT))


def _compute_segment_thresholds(
    buyers: DataFrame, group_cols: Sequence[str], spend_col: str
) -> DataFrame:
    """Return a `floors` struct per group with the minimum qualifying spend for each segment.

    Among n ascending values, the interpolated p-quantile lies at position p(n - 1). A value is at
    or above the quantile if and only if its last occurrence is at or after that position. Comparing
    integer ranks rather than amounts keeps rounding errors from moving a buyer across a boundary.
    """
    last_position = F.col("through") - 1
    max_position = F.col("size") - 1
    threshold_aggs = (
        F.min(
            F.when(last_position * 100 >= max_position * percentile, F.col(spend_col))
        ).alias(name)
        for name, percentile in SEGMENT_PERCENTILES.items()
    )
    ranks = rank_distinct_values(buyers, group_cols, spend_col)
    return ranks.groupBy(*group_cols).agg(F.struct(*threshold_aggs).alias("floors"))


def segment_buyers(lifetime: DataFrame) -> DataFrame:
    """Add a `segment` column to `customer_lifetime` output, using exact spend quantiles."""
    buyers = checkpoint(lifetime)
    thresholds = _compute_segment_thresholds(buyers, [], "total_spent").first().floors
    literals = {
        name: F.lit(threshold) for name, threshold in thresholds.asDict().items()
    }
    return buyers.withColumn("segment", _assign_segment(F.col("total_spent"), literals))


def customer_segmentation(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime value and spend segment for each customer whose mobile number has orders."""
    return join_customer_details(
        segment_buyers(customer_lifetime(lines, customers)), customers
    )


def approximate_segments(lifetime: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Segment buyers by approximate quantiles, with a rank error of at most about n / `accuracy`.

    This takes one pass over the buyers instead of a sort. The cut points are included as columns.
    """
    buyers = checkpoint(
        lifetime.select("mobile_number", F.col("total_spent").cast("double"))
    )
    percentiles = sorted(SEGMENT_PERCENTILES.values())
    quantile_agg = F.percentile_approx(
        "total_spent", [p / 100 for p in percentiles], accuracy
    )
    quantiles = buyers.agg(quantile_agg).first()[0] or [None] * len(percentiles)
    cut_points = {
        p: F.lit(value).cast("double") for p, value in zip(percentiles, quantiles)
    }
    thresholds = {
        name: cut_points[percentile] for name, percentile in SEGMENT_PERCENTILES.items()
    }
    return buyers.withColumns(
        {
            **{
                f"p{percentile}": cut_point
                for percentile, cut_point in cut_points.items()
            },
            "segment": _assign_segment(F.col("total_spent"), thresholds),
        }
    )


def segment_migration(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute buyer count and spend for each year-over-year segment transition.

    Each year is segmented independently. A buyer with no lines in a year is Inactive for that year.
    """
    lines_with_year = lines.withColumn(
        "year", F.year(utc_date(F.col("order_date_time")))
    )
    totals = silver_totals(lines_with_year, customers, "mobile_number", "year")
    yearly_spend = checkpoint(totals.select("mobile_number", "year", "revenue"))
    # One row per calendar year, so this is small enough to collect and broadcast.
    thresholds = checkpoint(
        _compute_segment_thresholds(yearly_spend, ["year"], "revenue")
    )
    years = {row.year for row in thresholds.select("year").collect()}

    threshold_cols = {name: F.col("floors")[name] for name in SEGMENT_PERCENTILES}
    buyer_state = F.struct(
        _assign_segment(F.col("revenue"), threshold_cols).alias("segment"), "revenue"
    )
    is_from_year = F.col("year") == F.col("from_year")
    transitions = (
        yearly_spend.join(F.broadcast(thresholds), "year")
        .withColumn("from_year", F.explode(F.array(F.col("year") - 1, F.col("year"))))
        .filter(F.col("from_year").isin([year for year in years if year + 1 in years]))
        .groupBy("mobile_number", "from_year")
        .agg(
            F.max(F.when(is_from_year, buyer_state)).alias("before"),
            F.max(F.when(~is_from_year, buyer_state)).alias("after"),
        )
    )
    return transitions.groupBy(
        "from_year",
        F.coalesce("before.segment", F.lit(INACTIVE)).alias("from_segment"),
        F.coalesce("after.segment", F.lit(INACTIVE)).alias("to_segment"),
    ).agg(
        F.count("*").alias("buyers"),
        coalesce_zero(F.sum("before.revenue")).alias("spend_before"),
        coalesce_zero(F.sum("after.revenue")).alias("spend_after"),
    )
