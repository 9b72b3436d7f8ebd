"""Tests comparing sketch estimates and samples with exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, rows_of, run_sql_as_pandas
from tillbook.operators import sampling, sketches
from tillbook.queries import customers, estimates
from tillbook.queries.shop import ShopDataset


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(values, estimate, quantile, tolerance):
    assert (values < estimate - 1e-6).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate + 1e-6).sum() >= (quantile - tolerance) * len(values) - 1


def test_approximate_segments(spark, shop):
    actual = estimates.approx_customer_segmentation(spark, shop).toPandas()
    exact = (
        run_sql_as_pandas(shop, "customer_lifetime")
        .set_index("mobile_number")
        .total_spent
    )
    assert dict(zip(actual.mobile_number, actual.total_spent)) == pytest.approx(
        exact.to_dict()
    )
    (thresholds,) = actual[["p80", "p50", "p20"]].drop_duplicates().to_numpy()
    for threshold, quantile in zip(thresholds, (0.8, 0.5, 0.2)):
        assert_near_rank(exact, threshold, quantile, 0.005)
    meets_threshold = [actual.total_spent >= threshold for threshold in thresholds]
    assert (
        actual.segment
        == np.select(meets_threshold, ["VIP", "Regular", "Occasional"], "New")
    ).all()


def test_active_customers(spark, shop):
    lines = run_sql_as_pandas(shop, "silver_orders").fillna({"region": "Unmatched"})
    month = lines.order_date_time.dt.strftime("%Y-%m")
    lines = lines[["region", "mobile_number", "order_id"]].replace("", None)
    exact = pd.concat(
        lines.assign(period=period, region=region)
        for period in (month, month.str[:4], "ALL")
        for region in (lines.region, "ALL")
    ).groupby(["period", "region"])
    actual = estimates.approx_active_customers(spark, shop).toPandas()
    actual = actual.set_index(["period", "region"]).sort_index()
    assert actual.line_count.to_dict() == exact.size().to_dict()
    for estimate_column, column in (
        ("approx_buyers", "mobile_number"),
        ("approx_orders", "order_id"),
    ):
        exact_counts = exact[column].nunique()
        assert (
            (actual[estimate_column] - exact_counts).abs()
            <= np.maximum(0.05 * exact_counts, 2)
        ).all()


def test_heavy_hitters(spark, shop):
    lines = run_sql_as_pandas(shop, "clean_orders")
    actual = estimates.approx_heavy_keys(spark, shop).toPandas()
    assert set(actual.total_lines) == {len(lines)}
    for dimension in ("mobile_number", "sku_id"):
        counts = (
            actual[actual.dimension == dimension].set_index("key_value").approx_lines
        )
        approx_freqs = counts / len(lines)
        exact_freqs = lines[dimension].value_counts() / len(lines)
        assert set(exact_freqs.index[exact_freqs >= 0.005]) <= set(approx_freqs.index)
        assert (exact_freqs[approx_freqs.index] >= 0.004).all()
        assert ((exact_freqs[approx_freqs.index] - approx_freqs).abs() <= 0.001).all()


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    n = F.col("id")
    key = (
        F.when(n % 200 == 0, "just enough")
        .when(n % 256 == 1, "rare")
        .when(n < 90_000, "early")
    )
    lines = spark.range(1_000_000, numPartitions=20).select(
        key.otherwise(n.cast("string")).alias("key"),
        F.lit(None).cast("string").alias("unused"),
    )
    actual = {
        row[1]: row[2]
        for row in rows_of(sketches.find_heavy_hitters(lines, ("key", "unused")))
    }
    assert actual == pytest.approx({"just enough": 5000, "early": 89_198}, abs=1000)


def test_order_value_quantiles(spark, shop):
    orders = run_sql_as_pandas(shop, "order_headers")
    amounts_by_month = orders.order_amount.groupby(
        orders.order_date_time.dt.strftime("%Y-%m")
    )
    amounts = {"ALL": orders.order_amount, **dict(list(amounts_by_month))}
    actual = rows_of(estimates.approx_order_value_quantiles(spark, shop))
    assert {row[:2] for row in actual} == {
        (period, len(v)) for period, v in amounts.items()
    }
    for period, _, *quantile_estimates in actual:
        for estimate, quantile in zip(
            quantile_estimates, (0.5, 0.9, 0.99), strict=True
        ):
            assert_near_rank(amounts[period], estimate, quantile, 0.002)


def test_ten_percent_sample_is_unbiased_and_keeps_all_rows_per_buyer(spark, shop):
    lines = run_sql_as_pandas(shop, "clean_orders")
    customers_pdf = run_sql_as_pandas(shop, "clean_customers")
    result = customers.customer_sample_extract(spark, shop)
    sampled_keys = {row[0] for row in rows_of(result)}
    all_keys = {*lines.mobile_number, *customers_pdf.mobile_number}
    keys_by_last_digit = [
        {number for number in all_keys if number.endswith(digit)}
        for digit in "0123456789"
    ]
    for group in (
        all_keys,
        *keys_by_last_digit,
        *customers_pdf.groupby("region").mobile_number.agg(set),
    ):
        assert (
            abs(len(group & sampled_keys) - len(group) / 10)
            <= 1.5 * math.sqrt(len(group)) + 1
        )
    amounts = lines.groupby("mobile_number").total_amount
    metrics = (
        customers_pdf.mobile_number.value_counts(),
        amounts.size(),
        amounts.sum(),
    )
    assert_rows_equal(
        result,
        [
            (key, *(float(metric.get(key, 0)) for metric in metrics))
            for key in sampled_keys
        ],
    )


def test_samples_are_nested_and_depend_on_seed(spark, medium_shop):
    def sample_rows(fraction, seed):
        return set(
            rows_of(
                sampling.sample_buyers(
                    ShopDataset(spark, medium_shop).customers, fraction, seed
                )
            )
        )

    assert sample_rows(0.1, seed=1) < sample_rows(0.2, seed=1)
    assert sample_rows(0.1, seed=1) != sample_rows(0.1, seed=2)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_customer_segmentation,
        estimates.approx_active_customers,
        estimates.approx_heavy_keys,
        estimates.approx_order_value_quantiles,
        customers.customer_sample_extract,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert_rows_equal(query(spark, empty_shop), [])
