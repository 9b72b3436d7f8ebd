"""Aggregations over the silver order table, whether or not it has been materialized.

In silver, each line fans out to one row per customer with its mobile number, and the full order
amount is repeated on every line. The aggregations here count those rows without deduplicating.

Operators that take `lines` and `customers` accept either silver lines or cleaned lines, which have
no `region`, and return the same result for both. Cleaned lines are weighted by the number of rows
they would produce in silver instead of being fanned out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scaling.joins import hint_shuffle_hash, skew_join

WEIGHT_COLUMN = "_copies"
UNMATCHED = "Unmatched"
ALL = "ALL"

ADDITIVE_MEASURES = ("line_count", "revenue")


def weighted_lines(
    lines: DataFrame, customers: DataFrame, by_region: bool = False
) -> DataFrame:
    """Add the `_copies` weight column: the number of silver rows that each line represents.

    With `by_region`, a line appears once per customer `region`, or with a null region if unmatched.
    """
    if "region" in lines.columns:
        return lines.withColumn(WEIGHT_COLUMN, F.lit(1))
    weights = _count_customers_per_mobile(customers, by_region)
    joined = skew_join(
        lines,
        hint_shuffle_hash(weights) if by_region else weights,
        "mobile_number",
        "left",
    )
    return joined.fillna(1, [WEIGHT_COLUMN])


def weighted_sum(measure: str) -> Column:
    """Return the weighted sum of a measure over the output of `weighted_lines`."""
    return F.sum(F.col(measure) * F.col(WEIGHT_COLUMN))


def aggregate_silver(
    lines: DataFrame, customers: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate the silver rows by `keys`. Measures must be additive (counts or sums).

    Cleaned lines are pre-aggregated by mobile number and keys before the join to customers.
    """
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    if "region" in lines.columns:
        return lines.groupBy(*keys).agg(*aggregates)
    mobile_totals = lines.groupBy("mobile_number", *keys).agg(*aggregates)
    weighted = scale_by_customer_count(mobile_totals, customers, list(measures))
    return weighted.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def silver_totals(lines: DataFrame, customers: DataFrame, *keys: str) -> DataFrame:
    """Compute `line_count`, `revenue`, `first_order` and `last_order` of the silver rows by `keys`.

    Each key is a column of `lines`, or `region`. Cleaned lines are pre-aggregated by mobile number
    before the join to customers, so that even a hot key contributes only a few rows.
    """
    if "region" in lines.columns:
        return aggregate_lines(lines, keys)
    line_keys = [key for key in keys if key not in ("mobile_number", "region")]
    mobile_totals = aggregate_lines(lines, ["mobile_number", *line_keys])
    mobile_totals = scale_by_customer_count(
        mobile_totals, customers, ADDITIVE_MEASURES, by_region="region" in keys
    )
    if "mobile_number" in keys:
        return mobile_totals.select(
            *keys, *ADDITIVE_MEASURES, "first_order", "last_order"
        )
    return roll_up(mobile_totals, keys)


def roll_up(totals: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Roll up the output of `aggregate_lines` to a coarser grain, adding any `extra_aggs`."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        *extra_aggs,
    )


def aggregate_lines(
    lines: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the `silver_totals` measures without weighting, adding any `extra_aggs`."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.sum("total_amount").alias("revenue"),
        F.min("order_date_time").alias("first_order"),
        F.max("order_date_time").alias("last_order"),
        *extra_aggs,
    )


def scale_by_customer_count(
    mobile_totals: DataFrame,
    customers: DataFrame,
    measures: Sequence[str],
    by_region: bool = False,
) -> DataFrame:
    """Multiply cleaned-line totals by each mobile number's customer count, to match silver."""
    weight = F.coalesce(WEIGHT_COLUMN, F.lit(1))
    return (
        mobile_totals.join(
            _count_customers_per_mobile(customers, by_region), "mobile_number", "left"
        )
        .withColumns({name: F.col(name) * weight for name in measures})
        .drop(WEIGHT_COLUMN)
    )


def sharing_customers(customers: DataFrame) -> DataFrame:
    """Return the few customers who share a mobile number. Only they affect non-regional totals."""
    shared_numbers = _count_customers_per_mobile(customers, by_region=False).drop(
        WEIGHT_COLUMN
    )
    return skew_join(customers.select("mobile_number"), shared_numbers, "mobile_number")


def _count_customers_per_mobile(customers: DataFrame, by_region: bool) -> DataFrame:
    """Count customers per mobile number. Without `by_region`, return only shared numbers."""
    customer_count = F.count("*").alias(WEIGHT_COLUMN)
    if by_region:
        return customers.groupBy("mobile_number", "region").agg(customer_count)
    return (
        customers.groupBy("mobile_number")
        .agg(customer_count)
        .filter(F.col(WEIGHT_COLUMN) > 1)
    )
