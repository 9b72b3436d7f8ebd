"""Tests for the physical plan properties that the jobs rely on to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.plans import recorded_plans
from tillbook.operators import enrichment, identity, kpis, sql_kpis
from tillbook.plans.silver import publish_silver
from tillbook.queries import customers, quality, runs, sales, silver
from tillbook.queries import kpis as kpi_queries
from tillbook.queries.shop import RUN_TIME, ShopDataset
from tillbook.session import session_settings

PARSING_PLAN_FRAGMENT = "Generate explode(array(struct(order_date_time"


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def test_clean_orders_runs_in_one_stage_and_parses_each_value_once(spark, small_shop):
    plan = get_executed_plan(silver.clean_orders(spark, small_shop))
    assert "Exchange" not in plan
    assert set(re.findall(r"\*\((\d+)\)", plan)) == {"1"}
    assert plan.count("as decimal(18,4))") == 2


def test_scans_prune_unused_columns(spark, small_shop):
    plan = get_executed_plan(kpi_queries.regional_revenue(spark, small_shop))
    assert not re.search("sku_id|customer_name|_source_file", plan)


def test_recent_lines_filter_is_pushed_down_to_scan(spark, small_shop):
    lines, _ = ShopDataset(spark, small_shop).stored_sales()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(kpis.recent_lines(lines))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(order_date_time", plan)


def count_scanned_partitions(df) -> list[int]:
    """Return the number of partitions read by each scan of a month-partitioned table."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        assert re.search(r"PartitionFilters: \[[^]]*order_year", get_executed_plan(df))
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        leaves.apply(i).metrics().get("numPartitions") for i in range(leaves.size())
    )
    return [metric.get().value() for metric in metrics if metric.isDefined()]


def test_dataframe_and_sql_top_customers_prune_silver_partitions(spark, small_shop):
    tables = publish_silver(ShopDataset(spark, small_shop).store_silver())
    assert (
        tables.silver_orders.select("order_year", "order_month").distinct().count()
        >= 36
    )
    for df in (
        kpis.recent_lines(tables.silver_orders),
        sql_kpis.top_customers(tables, RUN_TIME),
    ):
        assert count_scanned_partitions(df) in ([1], [2])


@pytest.mark.parametrize(
    "query", [runs.silver_layer_run, kpi_queries.top_customers_30d]
)
def test_lines_are_parsed_once(spark, small_shop, query):
    with recorded_plans(spark) as plans:
        query(spark, small_shop).collect()
    assert "".join(plans).count(PARSING_PLAN_FRAGMENT) == 1


@pytest.mark.parametrize(
    "query",
    [
        kpi_queries.top_customers_30d,
        kpi_queries.executive_summary,
        customers.customer_segmentation,
        customers.reorder_intervals,
        customers.regional_revenue_as_ordered,
        customers.top_customers_30d_backfill,
        customers.likely_duplicate_customers,
        sales.daily_revenue_anomalies,
        sales.sku_pair_affinity,
    ],
)
def test_no_cross_joins_or_python_udfs(spark, small_shop, query):
    with recorded_plans(spark) as plans:
        query(spark, small_shop).collect()
    assert not re.search("Cartesian|NestedLoop|Python", "".join(plans))


@pytest.mark.parametrize(
    "query",
    [
        kpi_queries.regional_revenue,
        kpi_queries.repeat_customers,
        kpi_queries.monthly_trends,
        sales.product_analysis,
        quality.late_arrival_restatement,
        runs.monthly_trends_refresh,
        customers.customer_lifetime,
        customers.dormant_customers,
        quality.unmatched_mobiles,
        quality.shared_mobile_audit,
        silver.order_headers,
    ],
)
def test_lines_are_aggregated_before_first_shuffle(
    spark, small_shop, many_partitions, query
):
    with recorded_plans(spark) as plans:
        query(spark, small_shop).collect()
    stages = (stage for plan in plans for stage in plan.split("Exchange "))
    first_stages = [stage for stage in stages if PARSING_PLAN_FRAGMENT in stage]
    assert first_stages and all(
        "Aggregate" in stage.split(PARSING_PLAN_FRAGMENT)[0] for stage in first_stages
    )


@pytest.fixture
def tiny_skew_limits(spark, many_partitions):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, skew_conf):
        yield


def make_keyed_rows(spark, num_rows: int, hot: bool):
    """Generate rows usable as order lines or customers; if `hot`, a third share a mobile number."""
    mobile_number = F.when(F.lit(hot) & (F.col("id") % 3 == 0), 0).otherwise(
        F.col("id")
    )
    id_hash = F.md5(F.col("id").cast("string"))
    return spark.range(num_rows, numPartitions=8).select(
        mobile_number.cast("string").alias("mobile_number"),
        *(id_hash.alias(name) for name in ("order_id", "sku_id")),
        *(F.col("id").alias(name) for name in ("sku_count", "total_amount")),
        F.timestamp_seconds("id").alias("order_date_time"),
    )


def as_customers(df):
    return df.select("mobile_number", "order_id", "sku_id", F.lit("West")).toDF(
        "mobile_number", "customer_id", "customer_name", "region"
    )


def sql_over_unstored_silver(lines, people):
    tables = sql_kpis.SilverTables(
        people, enrichment.enrich_orders(lines, people, RUN_TIME)
    )
    return sql_kpis.run_sql(tables, sql_kpis.REGIONAL_REVENUE_SQL)


@pytest.mark.parametrize(
    "operator", [enrichment.add_customer_context, sql_over_unstored_silver]
)
def test_hot_key_in_lines_triggers_skew_join(spark, tiny_skew_limits, operator):
    customers_df = as_customers(make_keyed_rows(spark, 3000, hot=False))
    result = operator(
        make_keyed_rows(spark, 30_000, hot=True), customers_df.union(customers_df)
    )
    assert "skew=true" in get_executed_plan(result)


def test_hot_key_in_customers_is_split_across_tasks(spark, tiny_skew_limits):
    lines = make_keyed_rows(spark, 1, hot=False)
    customers_df = as_customers(make_keyed_rows(spark, 300_000, hot=True))
    joined = enrichment.add_customer_context(lines, customers_df)
    assert_no_task_skew(joined, 100_000)


def test_hot_key_on_both_join_sides_is_split_across_tasks(spark, many_partitions):
    lines = make_keyed_rows(spark, 900, hot=True)
    customers_df = as_customers(make_keyed_rows(spark, 3000, hot=True))
    assert_no_task_skew(
        enrichment.add_customer_context(lines, customers_df), 300 * 1000 + 600
    )


def test_fuzzy_duplicate_pairs_for_hot_key_are_split_across_tasks(spark):
    name = (
        F.when(F.col("id") < 10, "Ana Vell").otherwise("Ana Vel").alias("customer_name")
    )
    mobile_number = F.lit("5550000001").alias("mobile_number")
    customers_df = spark.range(2000).select(
        F.col("id").cast("string").alias("customer_id"), name, mobile_number
    )
    assert_no_task_skew(identity.find_fuzzy_duplicates(customers_df), 2000 * 1999 // 2)


def assert_no_task_skew(df, expected_count: int) -> None:
    """Assert that the row count matches and no task produces more than a third of the rows."""
    rows_per_task = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == expected_count
        and max(rows_per_task) <= expected_count / 3
    )
