"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import orders, segments, sketches
from tillbook.queries.shop import ShopDataset
from tillbook.storage.scratch import new_scratch_path


def approx_customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by approximate spend quantiles, avoiding a global sort."""
    shop = ShopDataset(spark, data_dir)
    return segments.approximate_segments(
        segments.customer_lifetime(shop.lines, shop.customers)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders per region and period from stored monthly sketches."""
    shop = ShopDataset(spark, data_dir)
    activity_sketches = sketches.build_activity_sketches(shop.lines, shop.customers)
    stored_sketches = sketches.write_activity_sketches(
        activity_sketches, new_scratch_path(spark, "activity")
    )
    return sketches.active_customers(stored_sketches)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: mobile numbers and products on at least 0.5% of all order lines."""
    return sketches.find_heavy_hitters(ShopDataset(spark, data_dir).lines)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order amount, per month and overall."""
    return sketches.order_value_quantiles(
        orders.order_headers(ShopDataset(spark, data_dir).lines)
    )
