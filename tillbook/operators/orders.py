"""Aggregation of lines to order grain, so that the amount repeated on each line counts once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("order_id", "mobile_number", "order_date_time", "order_amount")


def order_headers(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines to one row per non-empty order ID.

    Timestamp, mobile number and amount come from the order's first line when sorted by those
    fields. `is_consistent` indicates whether all of the order's lines agree on all three.
    """
    header = F.struct("order_date_time", "mobile_number", "total_amount")
    first_header = F.min(header)
    return (
        lines.filter(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(
            first_header["mobile_number"].alias("mobile_number"),
            first_header["order_date_time"].alias("order_date_time"),
            first_header["total_amount"].alias("order_amount"),
            F.count("*").alias("line_count"),
            F.sum("sku_count").alias("total_units"),
            F.count_distinct(F.nullif("sku_id", F.lit(""))).alias("distinct_skus"),
            (first_header == F.max(header)).alias("is_consistent"),
        )
    )


def get_orders_with_buyer(lines: DataFrame) -> DataFrame:
    """Return the `ORDER_COLUMNS` of orders with a non-empty mobile number."""
    return (
        order_headers(lines).filter(F.col("mobile_number") != "").select(*ORDER_COLUMNS)
    )
