"""Deterministic buyer-level sampling that keeps all rows of each sampled buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import coalesce_zero


def sample_buyers(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for approximately `fraction` of the mobile numbers.

    Selection depends only on a hash of the number and the seed. Customers and lines can therefore
    be sampled independently, without a join, and a larger sample is a superset of a smaller one.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "mobile_number"), 11) / 2**53
    )
    return df.filter(normalized_hash < fraction)


def summarize_buyers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer count, line count and revenue per mobile number in either cleaned table."""
    combined = customers.select("mobile_number", "customer_id").unionByName(
        lines.select("mobile_number", "total_amount"), allowMissingColumns=True
    )
    return combined.groupBy("mobile_number").agg(
        F.count("customer_id").alias("customer_count"),
        F.count("total_amount").alias("line_count"),
        coalesce_zero(F.sum("total_amount")).alias("revenue"),
    )
