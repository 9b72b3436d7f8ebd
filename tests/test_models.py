"""Tests for trained models using held-out data, exact solutions and injected anomalies."""

import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparison import rows_of, run_sql_as_pandas
from tests.shops import (
    cleaned_customers,
    cleaned_lines,
    line,
    make_raw_df,
    write_raw_tables,
)
from tillbook.models import anomalies, prices, recommendations
from tillbook.operators import cleaning
from tillbook.queries.shop import RUN_TIME


@pytest.fixture(scope="module")
def orders(medium_shop):
    return run_sql_as_pandas(medium_shop, "order_headers").query("mobile_number != ''")


def to_pandas_by_buyer(df):
    return df.toPandas().set_index("mobile_number").sort_index()


def roc_auc(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / n_negative
    )


@pytest.fixture
def catch_all_shop(medium_shop, tmp_path):
    """Write a skewed copy of the medium shop's order lines, with a third on one order ID."""
    rows = pq.read_table(f"{medium_shop}/raw_order_lines.parquet").to_pylist()
    for row in rows[::3]:
        row["order_id"] = "catch-all"
    return write_raw_tables(tmp_path, raw_order_lines=rows)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_estimates_price_of_product_present_in_every_order(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tillbook.models.ridge.BROADCAST_ROWS", broadcast_rows)
    lines = cleaned_lines(
        spark, [line(f"O{n}", count="2", amount="100") for n in range(5)]
    )
    assert prices.price_estimates(lines).first().unit_price == pytest.approx(
        1000 / 20.01
    )


def test_recommends_only_unpurchased_products_when_few_remain(spark):
    rows = [line(mobile="1", sku=sku) for sku in "ABC"] + [line(mobile="2", sku="A")]
    actual = recommendations.recommend_products(cleaned_lines(spark, rows))
    assert sorted(rows_of(actual)) == [("2", 1, "B"), ("2", 2, "C")]


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(2)
    unit_prices = {"A": 10, "B": 25, "C": 60}
    rows = []
    for n in range(1500):
        units = {sku: rng.randint(1, 3) for sku in rng.sample(list(unit_prices), 2)}
        total = str(sum(unit_prices[sku] * count for sku, count in units.items()))
        for sku, count in units.items():
            rows.append(
                line(f"O{n}", str(n % 50), sku=sku, count=str(count), amount=total)
            )
    rows.append(line("mispriced", "1", sku="A", count="4", amount="120"))
    rows.append(line("bulk", "2", sku="A", count="900", amount="9000"))
    rows.append(line("no product", "3", sku=None, amount="120"))
    rows += [
        line("lost a line", "4", sku="A", count=count, amount="120")
        for count in ("1", "x")
    ]
    validated_df = cleaning.validate_lines(
        make_raw_df(spark, "raw_order_lines", rows), RUN_TIME
    )
    scores = anomalies.order_anomaly_scores(validated_df, cleaned_customers(spark, []))
    flagged_df = scores.where("is_anomaly").select("order_id", "reason")
    assert dict(rows_of(flagged_df)) == {"mispriced": "price", "bulk": "units"}
    assert scores.where("score >= 0").count() == 1504
