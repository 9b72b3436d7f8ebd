"""The four business KPIs and their derived metrics.

`lines` are silver or cleaned order lines; see `totals` for the aggregation rules. In particular, an
order's amount is counted once per line. `audits.revenue_bridge` quantifies the resulting overcount.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_number, add_duration, utc_date, utc_month
from tillbook.functions.numbers import TOTAL_TYPE, coalesce_zero
from tillbook.operators.totals import silver_totals, scale_by_customer_count
from tillbook.scaling.joins import skew_left_join
from tillbook.scaling.windows import apply_window_functions, running_sum, slice_groups
from tillbook.schema import CUSTOMER_FIELDS, ORDER_MONTH
from tillbook.storage.scratch import checkpoint

# Lookback window and size of the top-spender ranking.
RECENT_DAYS = 30
TOP_COUNT = 10

# Order line columns required by the KPIs.
KPI_INPUT_COLUMNS = ("order_id", "mobile_number", "order_date_time", "total_amount")


class Kpis(NamedTuple):
    """The four KPI tables."""

    repeat_customers: DataFrame
    monthly_trends: DataFrame
    regional_revenue: DataFrame
    top_customers_30d: DataFrame

    def in_order(self) -> "Kpis":
        """Sort each table for display, since row order is not preserved in storage."""
        return Kpis(
            self.repeat_customers.orderBy(F.desc("number_of_orders"), "customer_name"),
            self.monthly_trends.orderBy("month"),
            self.regional_revenue.orderBy(F.desc("regional_revenue"), "region"),
            sort_by_spend(self.top_customers_30d),
        )


def compute_kpis(lines: DataFrame, customers: DataFrame) -> Kpis:
    """Compute all four KPIs. `lines` should be materialized, since each KPI scans it."""
    return Kpis(
        repeat_customers(lines, customers),
        monthly_trends(lines, customers),
        regional_revenue(lines, customers),
        top_customers(lines, customers),
    )


def join_customer_details(mobile_metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customer fields on mobile number: one row per match, or nulls if unmatched."""
    customer_details = customers.select(*CUSTOMER_FIELDS)
    return skew_left_join(
        mobile_metrics, customer_details, "mobile_number", "customer_id"
    )


def repeat_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers whose mobile number has more than one order, by descending order count."""
    order_count = F.count_distinct("order_id").alias("number_of_orders")
    return build_repeat_customers(
        lines.groupBy("mobile_number").agg(order_count), customers
    )


def build_repeat_customers(order_counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the `repeat_customers` KPI from the `number_of_orders` per mobile number."""
    repeat_buyers = order_counts.select("mobile_number", "number_of_orders").filter(
        "number_of_orders > 1"
    )
    enriched = join_customer_details(repeat_buyers, customers).select(
        "customer_name", "number_of_orders"
    )
    return enriched.orderBy(F.desc("number_of_orders"), "customer_name")


def monthly_trends(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the distinct order count and revenue per UTC month, in chronological order."""
    if "region" not in lines.columns:
        return weighted_monthly_trends(orders_and_spend(lines), customers).orderBy(
            "month"
        )
    return (
        lines.groupBy(utc_month(F.col("order_date_time")).alias("month"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
        )
        .orderBy("month")
    )


def orders_and_spend(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines by month in one scan: a row per order, and `spend` per mobile."""
    order_keys = ["month", "order_id"]
    mobile_keys = ["month", "mobile_number"]
    return (
        lines.withColumn("month", utc_month(F.col("order_date_time")))
        .groupingSets([order_keys, mobile_keys], *mobile_keys, "order_id")
        .agg(F.when(F.grouping("order_id") == 1, F.sum("total_amount")).alias("spend"))
    )


def weighted_monthly_trends(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the monthly KPI from `orders_and_spend`, counting spend once per matching customer."""
    mobile_totals = summary.groupBy("month", "mobile_number").agg(
        F.count("order_id").alias("orders"), F.sum("spend").alias("spend")
    )
    by_month = scale_by_customer_count(mobile_totals, customers, ["spend"]).groupBy(
        "month"
    )
    return by_month.agg(
        F.sum("orders").alias("total_orders"), F.sum("spend").alias("total_revenue")
    )


def regional_revenue(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue per customer region, highest first, excluding lines with no customer."""
    return rank_regions(silver_totals(lines, customers, "region"))


def rank_regions(totals: DataFrame) -> DataFrame:
    """Build the `regional_revenue` KPI from any aggregate with `region` and `revenue` columns."""
    return (
        totals.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.sum("revenue").alias("regional_revenue"))
        .orderBy(F.desc("regional_revenue"), "region")
    )


def recent_lines(
    lines: DataFrame, days: int = RECENT_DAYS, end: Column | None = None
) -> DataFrame:
    """Return lines at or after `end` minus `days`. `end` defaults to the latest order timestamp.

    If the lines are partitioned by month, earlier partitions are pruned.
    """
    order_time = F.col("order_date_time")
    offset = -timedelta(days=days)
    if not set(ORDER_MONTH) <= set(lines.columns):
        # Apply the offset inside the subquery, as only a bare subquery is pushed down to the scan.
        default_start = lines.agg(add_duration(F.max(order_time), offset)).scalar()
        return lines.filter(
            order_time >= (default_start if end is None else add_duration(end, offset))
        )
    month_index = F.col("order_year") * 12 + F.col("order_month") - 1
    if end is None:
        latest_partition = lines.filter(
            month_index == lines.agg(F.max(month_index)).scalar()
        )
        latest_micros = latest_partition.agg(F.unix_micros(F.max(order_time))).first()[
            0
        ]
        end = F.timestamp_micros(F.lit(latest_micros).cast("long"))
    start = add_duration(end, offset)
    return lines.filter(
        (order_time >= start) & (month_index >= month_number(utc_date(start)))
    )


def spend_per_mobile(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return `recent_spend` per mobile number from lines already filtered to the recent window."""
    mobile_totals = silver_totals(lines, customers, "mobile_number")
    return mobile_totals.select("mobile_number", F.col("revenue").alias("recent_spend"))


def top_mobiles_by_spend(
    lines: DataFrame, customers: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the top `count` mobile numbers by `recent_spend`, breaking ties by lowest number."""
    spend = spend_per_mobile(lines, customers)
    return spend.orderBy(F.desc("recent_spend"), "mobile_number").limit(count)


def sort_by_spend(spenders: DataFrame) -> DataFrame:
    """Sort by descending spend, then by customer name with nulls last."""
    return spenders.orderBy(F.desc("recent_spend"), F.asc_nulls_last("customer_name"))


def add_spend_rank(spenders: DataFrame) -> DataFrame:
    """Add a `position` in `sort_by_spend` order, breaking ties by mobile number and region.

    Scales to any number of rows.
    """
    sort_keys = [
        F.desc("recent_spend"),
        F.asc_nulls_last("customer_name"),
        "mobile_number",
        "region",
    ]
    ranked = apply_window_functions(
        slice_groups(spenders, [], sort_keys), [], position=running_sum(F.lit(1))
    )
    return ranked.select("position", *spenders.columns).orderBy("position")


def join_top_spender_details(top_mobiles: DataFrame, customers: DataFrame) -> DataFrame:
    """Apply `join_customer_details` to the result of `top_mobiles_by_spend`.

    That result is small, so it is broadcast to prefilter the customers.
    """
    top_mobiles = checkpoint(top_mobiles)
    matched_customers = customers.join(
        F.broadcast(top_mobiles), "mobile_number", "left_semi"
    )
    return join_customer_details(
        top_mobiles, checkpoint(matched_customers.select(*CUSTOMER_FIELDS))
    )


def top_spenders(
    lines: DataFrame, customers: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the customers matching `top_mobiles_by_spend`.

    The result can exceed `count` rows when customers share a mobile number.
    """
    spenders = join_top_spender_details(
        top_mobiles_by_spend(lines, customers, count), customers
    )
    return sort_by_spend(spenders.select("customer_name", "recent_spend"))


def top_customers(
    lines: DataFrame,
    customers: DataFrame,
    days: int = RECENT_DAYS,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Return the top spenders in the `days`-day window ending at the latest order."""
    return top_spenders(recent_lines(lines, days), customers, count)


def executive_summary(kpis: Kpis) -> DataFrame:
    """Return a single row with the four headline metrics, all 0 if there are no sales."""
    return kpis.monthly_trends.agg(
        coalesce_zero(F.sum(F.col("total_revenue").cast(TOTAL_TYPE))).alias(
            "total_revenue"
        ),
        coalesce_zero(F.sum("total_orders")).alias("total_orders"),
    ).withColumns(
        {
            "repeat_customers": row_count(kpis.repeat_customers),
            "regions_covered": row_count(kpis.regional_revenue),
        }
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count of a DataFrame as a scalar subquery."""
    return df.agg(F.count("*")).scalar()
