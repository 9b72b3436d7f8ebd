"""Tests for data skew, using a synthetic dataset where one mobile number has half of all order lines."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import query_duckdb, assert_rows_equal, rows_of
from tests.shops import make_customer, line, write_raw_tables
from tillbook.operators.sql_kpis import run_sql
from tillbook.queries import estimates, kpis, silver, steps
from tillbook.queries.sql import statement

pytestmark = pytest.mark.usefixtures("many_partitions")

HOT_KEY = "5550000000"


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    regions = ("North", "South", "East", "West", "Central")
    customers = [
        make_customer(f"C{n}", mobile=f"555{n:07d}", region=regions[n % 5])
        for n in range(900)
    ]
    lines = [
        line(
            f"O{n}",
            f"555-{n % 2 * n % 997:07d}",
            f"{2015 + n % 11}-{n // 2 % 12 + 1:02d}-01",
        )
        for n in range(40_000)
    ]
    data_dir = tmp_path_factory.mktemp("busy")
    return write_raw_tables(data_dir, raw_customers=customers, raw_order_lines=lines)


def assert_hot_key_is_distributed(lines_df) -> None:
    hot_key_count = F.count_if(F.col("mobile_number") == HOT_KEY)
    partition_counts = [
        n
        for _, n in rows_of(lines_df.groupBy(F.spark_partition_id()).agg(hot_key_count))
    ]
    assert (
        sum(partition_counts) >= 20_000
        and max(partition_counts) <= sum(partition_counts) / 3
    )


@pytest.fixture
def counted_lines(monkeypatch) -> list:
    """Capture the silver orders DataFrame that each SQL KPI runs on."""
    captured_dfs = []

    def run_sql_spy(tables, *args):
        captured_dfs.append(tables.silver_orders)
        return run_sql(tables, *args)

    monkeypatch.setattr(kpis, "run_sql", run_sql_spy)
    return captured_dfs


def test_sql_monthly_trends_distributes_hot_key(spark, busy_shop, counted_lines):
    _, expected = query_duckdb(busy_shop, statement("monthly_trends"))
    assert_rows_equal(kpis.sql_monthly_trends(spark, busy_shop), expected)
    assert_hot_key_is_distributed(*counted_lines)


def test_sql_repeat_customers_distributes_hot_key(spark, busy_shop, counted_lines):
    _, expected = query_duckdb(busy_shop, statement("sql_repeat_customers"))
    assert_rows_equal(kpis.sql_repeat_customers(spark, busy_shop), expected)
    assert_hot_key_is_distributed(*counted_lines)


def count_sort_fallback_tasks(spark) -> int:
    """Return the number of sort fallback tasks across all aggregates in the last SQL execution."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    execution = status_store.executionsList().last()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    accumulator_ids = {
        m.accumulatorId()
        for m in as_java(execution.metrics())
        if "sort fallback" in m.name()
    }
    metric_values = as_java(
        status_store.executionMetrics(execution.executionId()).toList()
    )
    counts = [int(pair._2()) for pair in metric_values if pair._1() in accumulator_ids]
    assert counts
    return sum(counts)


def test_multi_year_sketch_aggregation_avoids_sort_fallback(spark, busy_shop):
    active_customers_df = estimates.approx_active_customers(spark, busy_shop)
    assert count_sort_fallback_tasks(spark) == 0
    assert_rows_equal(
        active_customers_df.filter("period = 'ALL' and region = 'ALL'").select(
            "line_count"
        ),
        [(40_000,)],
    )


def test_customer_join_distributes_hot_key(spark, busy_shop):
    joined_df = steps.join_order_customer(spark, busy_shop)
    assert_rows_equal(
        joined_df, query_duckdb(busy_shop, statement("join_order_customer"))[1]
    )
    assert_hot_key_is_distributed(joined_df)


def test_silver_orders_distributes_hot_key(spark, busy_shop):
    lines_df = silver.silver_orders(spark, busy_shop)
    assert_rows_equal(lines_df, query_duckdb(busy_shop, statement("silver_orders"))[1])
    assert_hot_key_is_distributed(lines_df)
