"""Dashboard datasets, ready for any charting tool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide
from tillbook.operators import kpis
from tillbook.scaling.joins import union_all
from tillbook.storage.scratch import checkpoint

TOP_CUSTOMER_COUNT = 5


def top_spenders_with_region(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the top-spender KPI rows with each customer's region."""
    return kpis.join_top_spender_details(
        kpis.top_mobiles_by_spend(kpis.recent_lines(lines), customers), customers
    )


def limit_top_spenders(
    top_spenders: DataFrame, count: int = TOP_CUSTOMER_COUNT
) -> DataFrame:
    """Return the first `count` top spenders, ordered by descending spend and then by name."""
    return kpis.sort_by_spend(top_spenders).limit(count)


def region_shares(customers: DataFrame) -> DataFrame:
    """Return the count and percentage of the given customers in each region."""
    by_region = customers.filter(F.col("region").isNotNull()).groupBy("region")
    counts = checkpoint(by_region.agg(F.count("*").alias("customers")))
    total_customers = counts.agg(F.sum("customers")).scalar()
    return counts.withColumn(
        "share_pct", safe_divide(F.col("customers") * 100, total_customers)
    )


def dashboard_panels(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per data point: revenue by month and region, top spenders and their regions."""
    top_spenders = checkpoint(top_spenders_with_region(lines, customers))
    monthly = kpis.monthly_trends(lines, customers)
    regional = kpis.regional_revenue(lines, customers)
    return union_all(
        [
            _build_panel("monthly_revenue", monthly, "month", "total_revenue"),
            _build_panel("regional_revenue", regional, "region", "regional_revenue"),
            _build_panel(
                "top_customers",
                limit_top_spenders(top_spenders),
                "customer_name",
                "recent_spend",
            ),
            _build_panel(
                "customer_regions", region_shares(top_spenders), "region", "customers"
            ),
        ]
    )


def _build_panel(
    name: str, df: DataFrame, label_column: str, value_column: str
) -> DataFrame:
    share = F.col("share_pct") if "share_pct" in df.columns else F.lit(None)
    return df.select(
        F.lit(name).alias("panel"),
        F.col(label_column).alias("label"),
        F.col(value_column).cast("double").alias("value"),
        share.cast("double").alias("share_pct"),
    )
