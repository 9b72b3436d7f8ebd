"""Tests for KPI edge cases: duplicate and unmatched mobile numbers, window boundaries and ties."""

from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal, rows_of
from tests.shops import RUN_TIME, cleaned_customers, cleaned_lines, make_customer, line
from tillbook.operators import (
    enrichment,
    kpis,
    products,
    reports,
    segments,
    sql_kpis,
    trends,
)
from tillbook.queries.shop import ShopDataset


def make_silver_tables(spark, customers, lines):
    customers_df = enrichment.enrich_customers(
        cleaned_customers(spark, customers), RUN_TIME
    )
    orders_df = enrichment.enrich_orders(
        cleaned_lines(spark, lines), customers_df, RUN_TIME
    )
    return sql_kpis.SilverTables(customers_df, orders_df)


@pytest.mark.parametrize(
    "operator",
    [
        kpis.repeat_customers,
        kpis.monthly_trends,
        kpis.regional_revenue,
        kpis.top_customers,
        segments.customer_lifetime,
        products.product_analysis,
        trends.seasonal_trends,
        trends.revenue_cube,
    ],
)
def test_cleaned_and_silver_lines_give_the_same_result(spark, awkward_shop, operator):
    shop = ShopDataset(spark, awkward_shop)
    silver_result = operator(shop.silver.silver_orders, shop.silver_customers)
    assert_rows_equal(operator(shop.lines, shop.customers), silver_result)


def test_duplicate_mobile_fans_out_per_customer_and_again_in_sql(spark):
    tables = make_silver_tables(
        spark, [make_customer("C1"), make_customer("C2")], [line(amount="100")]
    )
    assert tables.silver_orders.count() == 2
    assert_rows_equal(kpis.regional_revenue(*reversed(tables)), [("West", 200)])
    assert_rows_equal(
        sql_kpis.all_kpis(tables, RUN_TIME).regional_revenue, [("West", 400)]
    )


def test_lines_without_matching_customer(spark):
    lines = [line(order_id, "5559999999", "2026-01-01") for order_id in ("O1", "O2")]
    tables = make_silver_tables(spark, [make_customer()], lines)
    expected_monthly = [("2026-01", 2, 200)]
    dataframe_results = [
        rows_of(table) for table in kpis.compute_kpis(*reversed(tables))
    ]
    assert dataframe_results == [[(None, 2)], expected_monthly, [], [(None, 200)]]
    assert [rows_of(table) for table in sql_kpis.all_kpis(tables, RUN_TIME)] == [
        [],
        expected_monthly,
        [],
        [],
    ]


def test_lookback_window_is_720_hours_across_dst_transition(spark):
    amounts_by_time = {
        "2025-03-31T12:00": "1",
        "2025-03-01T12:00": "10",
        "2025-03-01T11:59:59.999999": "100",
    }
    lines = cleaned_lines(
        spark,
        [line(time=time, amount=amount) for time, amount in amounts_by_time.items()],
    )
    customers = cleaned_customers(spark, [make_customer()])
    assert_rows_equal(kpis.top_customers(lines, customers), [("Ana Vel", 11)])


def test_top_ten_breaks_ties_lexicographically_by_mobile_number(spark):
    lines = cleaned_lines(spark, [line(mobile=str(number)) for number in range(1, 12)])
    top_df = kpis.top_mobiles_by_spend(lines, cleaned_customers(spark, []))
    assert [number for number, _ in rows_of(top_df)] == "1 10 11 2 3 4 5 6 7 8".split()


@pytest.mark.parametrize(
    ("spends", "expected"),
    [
        ([5], "VIP"),
        ([5, 5, 5], "VIP VIP VIP"),
        ([10, 20], "New VIP"),
        ([1, 2, 3, 4, 5, 6], "New Occasional Occasional Regular VIP VIP"),
    ],
)
def test_segment_boundaries(spark, spends, expected):
    rows = [
        line(mobile=str(number), amount=str(spend))
        for number, spend in enumerate(spends)
    ]
    empty_customers = cleaned_customers(spark, [])
    result = segments.customer_segmentation(cleaned_lines(spark, rows), empty_customers)
    assert [
        row.segment for row in result.orderBy("mobile_number").collect()
    ] == expected.split()


def test_kpi_results_are_sorted(spark, awkward_shop, many_partitions):
    shop = ShopDataset(spark, awkward_shop)
    for kpi_tables in kpis.compute_kpis(shop.lines, shop.customers), sql_kpis.all_kpis(
        shop.silver, RUN_TIME
    ):
        repeat, monthly, regional, top = map(rows_of, kpi_tables)
        assert monthly == sorted(monthly)
        for rows in repeat, regional, top:
            assert rows == sorted(rows, key=lambda row: -row[1])


def test_report_part_files_preserve_line_order(
    spark, awkward_shop, many_partitions, tmp_path
):
    tables = kpis.compute_kpis(*ShopDataset(spark, awkward_shop).stored_sales())
    lines = rows_of(reports.write_text_report(tables, str(tmp_path), RUN_TIME))
    part_files = sorted(
        Path(reports.report_path(str(tmp_path), RUN_TIME, "txt")).glob("part-*")
    )
    assert len(part_files) > 1
    assert [number for number, _ in lines] == list(range(1, len(lines) + 1))
    report_text = "".join(part.read_text(encoding="utf-8") for part in part_files)
    assert report_text == "".join(f"{text}\n" for _, text in lines)


# Synthetic SQL injection payloads.
@pytest.mark.parametrize(
    "name", ["x' OR '1'='1", "a\\' --", ":name", "${spark.app.name}", "{0}"]
)
def test_sql_parameters_are_bound_as_literals(spark, name):
    tables = make_silver_tables(spark, [make_customer()], [line()])
    statement = "SELECT :name, count_if(customer_name = :name) FROM silver_customers"
    assert_rows_equal(sql_kpis.run_sql(tables, statement, {"name": name}), [(name, 0)])
    assert not any(table.isTemporary for table in spark.catalog.listTables())
