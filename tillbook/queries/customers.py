"""Customer jobs: lifetime value, segmentation, retention, history and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import (
    history,
    identity,
    leaderboard,
    retention,
    sampling,
    segments,
)
from tillbook.plans.incremental import CustomerTable
from tillbook.queries.shop import RUN_TIME, ShopDataset
from tillbook.storage.scratch import new_scratch_path, write_table


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend, mean amount, line count and first and last order per mobile number."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        segments.customer_lifetime(shop.lines, shop.customers)
    )


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers into VIP, Regular, Occasional or New by exact spend quantiles."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        segments.customer_segmentation(shop.lines, shop.customers)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize year-over-year buyer transitions between spend segments."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        segments.segment_migration(shop.lines, shop.customers)
    )


def top_customers_30d_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top ten spenders over a trailing 30-day window for every historical date."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        leaderboard.daily_top_spenders(shop.lines, shop.customers)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for buyer cohorts defined by first-order month."""
    return cast_decimals_to_double(
        retention.cohort_retention(ShopDataset(spark, data_dir).orders)
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return cast_decimals_to_double(
        retention.rfm_scores(ShopDataset(spark, data_dir).orders, RUN_TIME)
    )


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between orders for each repeat buyer."""
    return retention.reorder_intervals(ShopDataset(spark, data_dir).orders)


def dormant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who never ordered or have no orders in the 90 days before the run."""
    shop = ShopDataset(spark, data_dir)
    return retention.dormant_customers(shop.lines, shop.customers, RUN_TIME)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the customer table, upsert later exports and report the action per customer."""
    shop = ShopDataset(spark, data_dir)
    table = CustomerTable(spark, new_scratch_path(spark, "customers"))
    table.start_from(shop.customers)
    table.merge(0, shop.table("customer_updates"))
    return table.changes_since(batch_id=0).drop("update_no")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each customer with its validity period (SCD Type 2)."""
    shop = ShopDataset(spark, data_dir)
    versions = history.customer_history(shop.customers, shop.updates)
    return write_table(versions, new_scratch_path(spark, "customer_history"))


def regional_revenue_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by the customer's region as of the order time."""
    versions = customer_history(spark, data_dir)
    return cast_decimals_to_double(
        history.point_in_time_regional_revenue(
            ShopDataset(spark, data_dir).lines, versions
        )
    )


def likely_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer IDs with the same local mobile number and a fuzzy name match."""
    return identity.find_fuzzy_duplicates(ShopDataset(spark, data_dir).customers)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are transitively linked by shared or reassigned mobile numbers."""
    shop = ShopDataset(spark, data_dir)
    return identity.resolve_identities(
        shop.raw_customers, shop.table("customer_updates")
    )


def customer_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and summarize a deterministic 10% sample of buyers with all their records and lines."""
    shop = ShopDataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "sample")
    customers = write_table(
        sampling.sample_buyers(shop.customers), f"{output_dir}/customers"
    )
    lines = write_table(sampling.sample_buyers(shop.lines), f"{output_dir}/order_lines")
    return cast_decimals_to_double(sampling.summarize_buyers(lines, customers))
