"""DataFrame and SQL implementations of the four KPIs, and the reports derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import dashboard, enrichment, kpis, reconciliation, sql_kpis
from tillbook.operators.kpis import Kpis
from tillbook.operators.sql_kpis import SilverTables, run_sql
from tillbook.plans.silver import publish_silver
from tillbook.queries.shop import RUN_TIME, ShopDataset
from tillbook.scaling.joins import union_all
from tillbook.schema import ORDER_MONTH
from tillbook.storage.scratch import materialize

# Regions and periods to query. The last entry shows that parameter binding prevents SQL injection.
REGION_QUERY_PARAMS = (
    ("West", datetime(2025, 1, 1), datetime(2026, 1, 1)),
    ("Unknown", datetime(2023, 1, 1), datetime(2024, 7, 1)),
    ("West' OR '1'='1", datetime(2023, 1, 1), datetime(2026, 1, 1)),
)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose mobile number has multiple orders, by descending order count."""
    shop = ShopDataset(spark, data_dir)
    return kpis.repeat_customers(shop.lines, shop.customers)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct orders and revenue per month."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(kpis.monthly_trends(shop.lines, shop.customers))


def regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per customer region, highest first."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(kpis.regional_revenue(shop.lines, shop.customers))


def top_customers_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers of the top ten mobile numbers by 30-day spend as of the latest order."""
    return cast_decimals_to_double(
        kpis.top_customers(*ShopDataset(spark, data_dir).stored_sales())
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, total orders, repeat customer count and region count."""
    return cast_decimals_to_double(
        kpis.executive_summary(
            kpis.compute_kpis(*ShopDataset(spark, data_dir).stored_sales())
        )
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the four KPIs."""
    return reconciliation.kpi_summary(
        kpis.compute_kpis(*ShopDataset(spark, data_dir).stored_sales())
    )


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart data for the four dashboard panels."""
    return dashboard.dashboard_panels(*ShopDataset(spark, data_dir).stored_sales())


def customer_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of top spenders in each region."""
    sales = ShopDataset(spark, data_dir).stored_sales()
    return dashboard.region_shares(dashboard.top_spenders_with_region(*sales))


def sql_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat customers in SQL: one row per customer record, excluding unmatched numbers."""
    return run_sql(ShopDataset(spark, data_dir).silver, sql_kpis.REPEAT_CUSTOMERS_SQL)


def sql_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct orders and revenue per month in SQL."""
    return cast_decimals_to_double(
        run_sql(ShopDataset(spark, data_dir).silver, sql_kpis.MONTHLY_TRENDS_SQL)
    )


def sql_regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional revenue in SQL, which joins the silver lines to customers a second time."""
    return cast_decimals_to_double(
        run_sql(ShopDataset(spark, data_dir).silver, sql_kpis.REGIONAL_REVENUE_SQL)
    )


def sql_top_customers_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten customer records by spend in the 30 days before the run, using SQL."""
    return cast_decimals_to_double(
        sql_kpis.top_customers(ShopDataset(spark, data_dir).silver, RUN_TIME)
    )


def sql_kpi_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver tables and run all four SQL KPIs on them."""
    published = publish_silver(ShopDataset(spark, data_dir).store_silver())
    return cast_decimals_to_double(
        reconciliation.stack_kpis(sql_kpis.all_kpis(published, RUN_TIME))
    )


def _store_projected_silver(shop: ShopDataset) -> SilverTables:
    """Materialize both silver tables, pruning orders to the columns that the KPIs read."""
    customers = materialize(shop.silver_customers, "silver_customers")
    lines = enrichment.enrich_orders(shop.lines, customers, RUN_TIME)
    projected = lines.select(*kpis.KPI_INPUT_COLUMNS, *ORDER_MONTH, "region")
    return SilverTables(customers, materialize(projected, "silver_orders"))


def sql_parameter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the parameterized query for sales by region and period with three parameter sets."""
    tables = _store_projected_silver(ShopDataset(spark, data_dir))
    results = []
    for set_no, (region, from_time, to_time) in enumerate(REGION_QUERY_PARAMS, start=1):
        parameters = {"region": region, "from_time": from_time, "to_time": to_time}
        result = run_sql(tables, sql_kpis.REGION_SALES_SQL, parameters)
        results.append(result.select(F.lit(set_no).alias("set_no"), "*"))
    return cast_decimals_to_double(union_all(results))


def _compute_dataframe_and_sql_kpis(shop: ShopDataset) -> tuple[Kpis, Kpis]:
    tables = _store_projected_silver(shop)
    dataframe_kpis = kpis.compute_kpis(tables.silver_orders, tables.silver_customers)
    return dataframe_kpis, sql_kpis.all_kpis(tables, RUN_TIME)


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts between the DataFrame and SQL implementations of each KPI."""
    return reconciliation.compare_row_counts(
        *_compute_dataframe_and_sql_kpis(ShopDataset(spark, data_dir))
    )


def kpi_value_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the DataFrame and SQL implementations of each KPI."""
    return cast_decimals_to_double(
        reconciliation.compare_values(
            *_compute_dataframe_and_sql_kpis(ShopDataset(spark, data_dir))
        )
    )
