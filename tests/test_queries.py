"""Compare every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal, rows_of, sql_rows
from tests.shops import LARGE_DATA_CONF
from tillbook.cli import discover_queries
from tillbook.queries import sql
from tillbook.session import session_settings

QUERIES = discover_queries()

# Queries whose reference SQL is stored under a different name, mapped to that name.
EQUIVALENT_QUERIES = {
    "sql_monthly_trends": "monthly_trends",
    "stream_silver_orders": "silver_orders",
    "stream_dedup_lines": "distinct_lines",
    "stream_customer_upsert": "current_customers",
    "stream_monthly_trends": "monthly_trends",
    "stream_daily_regional_revenue": "daily_revenue_with_late_lines",
    "stream_top_customers_30d": "top_customers_30d",
    "stream_repeat_customers": "repeat_buyers_since",
    "stream_customer_lifetime": "customer_lifetime",
    "stream_quality_monitor": "feed_health",
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if EQUIVALENT_QUERIES.get(name, name) in sql.names()
]
JOB_QUERIES = [
    name for name in QUERIES_WITH_SQL if not QUERIES[name].__module__.endswith(".steps")
]
QUERIES_BY_DATASET = {
    "small_shop": JOB_QUERIES,
    "awkward_shop": QUERIES_WITH_SQL,
    "empty_shop": JOB_QUERIES,
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected_tests]

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, EQUIVALENT_QUERIES.get(name, name)
        )

    futures = {}
    for dataset_name in QUERIES_BY_DATASET:
        data_dir = request.getfixturevalue(dataset_name)
        conf = LARGE_DATA_CONF if dataset_name == "awkward_shop" else {}
        with session_settings(spark, conf), ThreadPoolExecutor(4) as pool:
            for name in (
                case["name"] for case in cases if case["shop_name"] == dataset_name
            ):
                futures[dataset_name, name] = pool.submit(compare, name, data_dir)
    return futures


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("check_")]
)
def test_individual_checks_match_full_suite(spark, awkward_shop, name):
    result = QUERIES[name](spark, awkward_shop)
    is_order_check = name in ("check_positive", "check_not_future", "check_price_range")
    dataset = "orders" if is_order_check else "customers"
    if name != "check_completeness":
        result = result.select(F.lit(dataset), "*")
    check_keys = {row[:2] for row in result.collect()}
    suite_rows = sql_rows(awkward_shop, "raw_quality_checks")
    assert len(check_keys) == {"check_completeness": 8, "check_positive": 2}.get(
        name, 1
    )
    assert_rows_equal(result, [row for row in suite_rows if row[:2] in check_keys])


def test_sort_results_returns_spenders_in_rank_order(spark, small_shop):
    assert rows_of(QUERIES["sort_results"](spark, small_shop)) == sorted(
        sql_rows(small_shop, "sort_results")
    )
