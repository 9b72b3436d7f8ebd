"""Product sales metrics and ABC classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide
from tillbook.operators.totals import aggregate_silver, weighted_lines, weighted_sum
from tillbook.scaling.windows import (
    group_sum,
    apply_window_functions,
    running_sum,
    slice_groups,
)

# A product qualifies for a class if higher-ranked products total less than this percent of revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def product_analysis(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return line count, units and revenue per product, sorted by descending revenue.

    Lines without a product ID form their own group, so that revenue reconciles with the total.
    """
    totals = aggregate_silver(
        lines,
        customers,
        ["sku_id"],
        orders_count=F.count("*"),
        total_units_sold=F.sum("sku_count"),
        total_revenue=F.sum("total_amount"),
    )
    revenue_per_unit = safe_divide(F.col("total_revenue"), F.col("total_units_sold"))
    return totals.withColumn("avg_revenue_per_unit", revenue_per_unit).orderBy(
        F.desc("total_revenue"), "sku_id"
    )


def classify_products_abc(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank each region's products by revenue and classify them as A, B or C by cumulative share."""
    revenue = F.col("revenue")
    sales = (
        weighted_lines(lines.filter(F.col("sku_id") != ""), customers, by_region=True)
        .filter(F.col("region").isNotNull())
        .groupBy("region", "sku_id")
        .agg(weighted_sum("total_amount").alias("revenue"))
    )
    ranked = apply_window_functions(
        slice_groups(sales, ["region"], [revenue.desc(), "sku_id"]),
        ["region"],
        position=running_sum(F.lit(1)),
        so_far=running_sum(revenue),
        total=group_sum(revenue),
    )
    preceding_revenue = F.col("so_far") - revenue
    class_exprs = (
        F.when(preceding_revenue * 100 < F.col("total") * threshold, label)
        for label, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "region",
        "sku_id",
        "revenue",
        "position",
        safe_divide(F.col("so_far"), F.col("total")).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )
