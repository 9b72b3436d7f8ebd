"""Tests for the shuffle, sort and storage costs of expensive jobs. All data is synthetic."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, rows_of
from tests.plans import recorded_plans
from tests.shops import (
    RUN_TIME,
    cleaned_customers,
    cleaned_lines,
    make_customer,
    line,
    make_raw_df,
)
from tillbook.models import anomalies, prices, ridge
from tillbook.operators import cleaning, enrichment, sketches
from tillbook.operators.orders import order_headers
from tillbook.plans import run_history, silver
from tillbook.plans.orders_table import SilverOrdersTable
from tillbook.queries import kpis, sales, steps
from tillbook.queries.shop import ShopDataset
from tillbook.scaling import joins
from tillbook.storage.batch_tables import BatchTable

pytestmark = pytest.mark.usefixtures("many_partitions")


def measure_max_shuffle_rows(df) -> int:
    """Execute the DataFrame and return the number of rows written by its largest shuffle."""

    def iter_shuffle_sizes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_sizes(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_sizes(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for n in range(node.children().size()):
            yield from iter_shuffle_sizes(node.children().apply(n))

    df.collect()
    return max(iter_shuffle_sizes(df._jdf.queryExecution().executedPlan()), default=0)


def assert_no_sort_merge_left_join(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search("ShuffledHashJoin .*mobile_number.*LeftOuter, BuildRight", plan)
    assert not re.search("SortMergeJoin .*LeftOuter", plan)


def test_broadcast_ridge_fit_shuffles_examples_once_and_matches_join_fit(
    spark, monkeypatch
):
    entries = [(1, "a", 2.0), (1, "b", 1.0), (2, "a", 1.0), (3, "b", 3.0)]
    entries = spark.createDataFrame(
        entries, "example int, feature string, value double"
    )
    labels = spark.createDataFrame(
        [(1, 45.0), (2, 10.0), (3, 75.0)], "example int, label double"
    )
    with recorded_plans(spark) as plans:
        broadcast_weights = dict(rows_of(ridge.fit_ridge(entries, labels, 0.01)))
    assert sum("hashpartitioning(example" in plan for plan in plans) == 1
    assert broadcast_weights == pytest.approx({"a": 10, "b": 25}, rel=0.01)
    monkeypatch.setattr(ridge, "BROADCAST_ROWS", 0)
    assert dict(rows_of(ridge.fit_ridge(entries, labels, 0.01))) == pytest.approx(
        broadcast_weights
    )


def test_deduplicates_lines_in_oversized_and_regular_orders(spark, monkeypatch):
    monkeypatch.setattr(prices, "TASK_ORDER_LINES", 3)
    rows = [*[line("big")] * 4, line("big", count="2"), *[line("small")] * 2]
    lines = cleaned_lines(spark, rows)
    order_items = prices.aggregate_order_items(lines, order_headers(lines))
    assert_rows_equal(order_items, [("big", "P1", 3), ("small", "P1", 1)])


def test_anomaly_scoring_avoids_uncompressed_checkpoint(spark, monkeypatch):
    validated_df = cleaning.validate_lines(
        make_raw_df(spark, "raw_order_lines", [line()]), RUN_TIME
    )
    monkeypatch.setattr(
        type(validated_df), "checkpoint", Mock(side_effect=AssertionError)
    )
    scores = anomalies.order_anomaly_scores(
        validated_df, cleaned_customers(spark, [make_customer()])
    )
    assert_rows_equal(scores.select("order_id", "is_anomaly"), [("O1", False)])


def test_build_silver_avoids_sort_merge_join(spark, small_shop):
    shop = ShopDataset(spark, small_shop)
    with recorded_plans(spark) as plans:
        silver.build_silver(
            shop.new_store(), shop.raw_customers, shop.raw_lines, RUN_TIME, False
        )
    assert "SortMergeJoin" not in "".join(plans)


def test_run_as_of_writes_zstd_parquet_without_rebalance_shuffle(spark, small_shop):
    shop = ShopDataset(spark, small_shop)
    with recorded_plans(spark) as plans:
        run = run_history.run_as_of(
            shop.new_store(), shop.raw_customers, shop.raw_lines, RUN_TIME
        )
    assert "REBALANCE" not in "".join(plans)
    assert all(
        file.endswith(".zstd.parquet") for file in run.table("orders").inputFiles()
    )
    assert_rows_equal(run.table("orders"), shop.silver.silver_orders)


def test_sql_monthly_trends_avoids_sort_merge_join(spark, small_shop):
    assert_no_sort_merge_left_join(kpis.sql_monthly_trends(spark, small_shop))


def test_sql_repeat_customers_avoids_sort_merge_join(spark, small_shop):
    assert_no_sort_merge_left_join(kpis.sql_repeat_customers(spark, small_shop))


def test_revenue_cube_avoids_sort_merge_join(spark, small_shop):
    assert_no_sort_merge_left_join(sales.revenue_cube(spark, small_shop))


def test_compaction_writes_one_file_per_task(spark, tmp_path):
    order_time = F.timestamp_seconds(F.col("id") * 86_400).alias("order_date_time")
    table = SilverOrdersTable(spark, str(tmp_path))
    table.append(
        0, spark.range(730).select(order_time, F.lit(1).alias("day")), load_date="day"
    )
    table.compact()
    files_per_task = Counter(
        re.search(r"/part-(\d+)", file)[1] for file in table.read().inputFiles()
    )
    assert list(files_per_task.values()) == [1] * 24


def test_activity_sketches_avoid_sort_merge_join(spark, small_shop):
    shop = ShopDataset(spark, small_shop)
    assert_no_sort_merge_left_join(
        sketches.build_activity_sketches(shop.lines, shop.customers)
    )


def test_join_order_customer_avoids_sort_merge_join(spark, small_shop):
    assert_no_sort_merge_left_join(steps.join_order_customer(spark, small_shop))


def test_silver_orders_avoid_sort_merge_join(spark, small_shop):
    assert_no_sort_merge_left_join(ShopDataset(spark, small_shop).silver.silver_orders)


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_restate_shuffles_few_unaffected_lines(
    spark, tmp_path, monkeypatch, bitmap_words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", bitmap_words)
    lines = cleaned_lines(spark, [line(f"O{n}", str(n)) for n in range(1000)])
    old_customers, new_customers = (
        enrichment.enrich_customers(
            cleaned_customers(spark, [make_customer(mobile=number)]), RUN_TIME
        )
        for number in "12"
    )
    table = SilverOrdersTable(spark, str(tmp_path))
    table.append(
        0,
        enrichment.enrich_orders(lines, old_customers, RUN_TIME, by_month=True),
        arranged=True,
    )
    original_replace = BatchTable.replace
    shuffle_sizes = []

    def spy_replace(batch_table, batch_id, rows, *args, **kwargs):
        shuffle_sizes.append(measure_max_shuffle_rows(rows))
        original_replace(batch_table, batch_id, rows, *args, **kwargs)

    monkeypatch.setattr(BatchTable, "replace", spy_replace)
    table.restate(1, old_customers, new_customers)
    assert 0 < shuffle_sizes[0] < 100
    assert_rows_equal(
        table.read(), enrichment.enrich_orders(lines, new_customers, RUN_TIME)
    )
