"""Queries for the cleaned and enriched tables, and for rows quarantined during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import cleaning, orders
from tillbook.queries.shop import RUN_TIME, ShopDataset
from tillbook.schema import ORDER_FIELDS
from tillbook.storage.scratch import new_scratch_path, write_table


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customers and deduplicate by ID, keeping the first exported record."""
    return ShopDataset(spark, data_dir).customers


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines with all keys, a positive amount and count, and no future time."""
    return ShopDataset(spark, data_dir).lines


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned customers enriched with name features and region group."""
    return ShopDataset(spark, data_dir).silver_customers


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines with date parts and categories, joined to customers on mobile number."""
    return ShopDataset(spark, data_dir).silver.silver_orders


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order to avoid double counting, flagging whether its lines agree."""
    return cast_decimals_to_double(
        orders.order_headers(ShopDataset(spark, data_dir).lines), keep=["order_amount"]
    )


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the customer rows dropped during cleaning, with their rejection reason."""
    rejected_df = cleaning.rejected_customers(
        ShopDataset(spark, data_dir).raw_customers
    )
    return write_table(rejected_df, new_scratch_path(spark, "quarantined_customers"))


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the order lines dropped during cleaning, with their source and rejection reason."""
    raw_df = ShopDataset(spark, data_dir).raw_lines.select(
        "_source_file", "_xml_order_index", *ORDER_FIELDS
    )
    rejected_df = cleaning.rejected_order_lines(raw_df, RUN_TIME)
    return write_table(rejected_df, new_scratch_path(spark, "quarantined_lines"))


def recovered_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines that become valid when their dates are parsed day-first."""
    return cleaning.recover_day_first_lines(
        rejected_order_lines(spark, data_dir), RUN_TIME
    )
