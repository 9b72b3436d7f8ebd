"""SQL over the silver tables: ad hoc queries and SQL implementations of the four KPIs.

The SQL KPIs count per customer record rather than per mobile number, exclude lines with no matching
customer, and anchor the lookback window at the run time rather than at the latest order. Results
can therefore differ from `kpis`; `reconciliation` reports the differences.
"""

import threading
from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tillbook.functions.dates import as_utc
from tillbook.operators.kpis import RECENT_DAYS, TOP_COUNT, Kpis

# Queries that join customers first pre-aggregate the lines to one row per mobile number. They use
# null-safe equality (<=>) for the reason documented in `scaling.joins.skew_join`.
REPEAT_CUSTOMERS_SQL = """
WITH buyers AS (
    SELECT mobile_number, count(DISTINCT order_id) AS number_of_orders
    FROM silver_orders
    GROUP BY mobile_number
)
SELECT customer_name, number_of_orders
FROM buyers JOIN silver_customers ON buyers.mobile_number <=> silver_customers.mobile_number
WHERE number_of_orders > 1
ORDER BY number_of_orders DESC, customer_name
"""

MONTHLY_TRENDS_SQL = """
SELECT format_string('%04d-%02d', order_year, order_month) AS month,
       count(DISTINCT order_id) AS total_orders,
       sum(total_amount) AS total_revenue
FROM silver_orders
GROUP BY order_year, order_month
ORDER BY month
"""

REGIONAL_REVENUE_SQL = """
WITH buyers AS (
    SELECT mobile_number, sum(total_amount) AS spend
    FROM silver_orders
    GROUP BY mobile_number
)
SELECT region, sum(spend) AS regional_revenue
FROM buyers JOIN silver_customers ON buyers.mobile_number <=> silver_customers.mobile_number
GROUP BY region
ORDER BY regional_revenue DESC, region
"""

TOP_CUSTOMERS_SQL = """
WITH buyers AS (
    SELECT mobile_number, sum(total_amount) AS recent_spend
    FROM silver_orders
    WHERE order_date_time >= :window_start AND order_year * 100 + order_month >= :first_month
    GROUP BY mobile_number
)
SELECT customer_name, recent_spend
FROM buyers JOIN silver_customers ON buyers.mobile_number <=> silver_customers.mobile_number
ORDER BY recent_spend DESC, customer_id
LIMIT :top_count
"""

CUSTOMER_SALES_SQL = """
WITH buyers AS (
    SELECT mobile_number, count(*) AS line_count, sum(total_amount) AS spend
    FROM silver_orders
    GROUP BY mobile_number
)
SELECT customer_id, customer_name, line_count, spend
FROM buyers JOIN silver_customers ON buyers.mobile_number <=> silver_customers.mobile_number
"""

REGION_SALES_SQL = """
SELECT count(*) AS line_count,
       count(DISTINCT order_id) AS total_orders,
       coalesce(sum(total_amount), 0) AS total_revenue
FROM silver_orders
WHERE region = :region AND order_date_time >= :from_time AND order_date_time < :to_time
"""

_temp_view_lock = threading.Lock()


class SilverTables(NamedTuple):
    """The two silver tables. Field names are used as the SQL view names."""

    silver_customers: DataFrame
    silver_orders: DataFrame


def run_sql(
    tables: SilverTables, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a parameterized SQL statement. `:name` values are bound, never parsed as SQL.

    The tables are registered as temporary views only while the statement is analysed, so that
    they do not shadow published tables with the same names afterwards.
    """
    spark = tables.silver_orders.sparkSession
    bind_values = {
        name: as_utc(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    with _temp_view_lock:
        try:
            for name, df in tables._asdict().items():
                df.createOrReplaceTempView(name)
            return spark.sql(statement, bind_values)
        finally:
            for name in tables._fields:
                spark.catalog.dropTempView(name)


def top_customers(
    tables: SilverTables,
    run_time: datetime,
    days: int = RECENT_DAYS,
    limit: int = TOP_COUNT,
) -> DataFrame:
    """Return the top customers by spend since `days` before the run, breaking ties by lower ID."""
    start = as_utc(run_time) - timedelta(days=days)
    window_params = {
        "window_start": start,
        "first_month": start.year * 100 + start.month,
    }
    return run_sql(tables, TOP_CUSTOMERS_SQL, {**window_params, "top_count": limit})


def all_kpis(tables: SilverTables, run_time: datetime) -> Kpis:
    """Compute the four KPIs using SQL."""
    return Kpis(
        run_sql(tables, REPEAT_CUSTOMERS_SQL),
        run_sql(tables, MONTHLY_TRENDS_SQL),
        run_sql(tables, REGIONAL_REVENUE_SQL),
        top_customers(tables, run_time),
    )
