"""Tests for individual cleaning, enrichment and data quality rules, using synthetic dirty data."""

from decimal import Decimal

from tests.comparison import assert_rows_equal, rows_of
from tests.shops import (
    RUN_TIME,
    cleaned_customers,
    cleaned_lines,
    make_customer,
    line,
    make_raw_df,
)
from tillbook.operators import cleaning, columns, enrichment, quality
from tillbook.queries.shop import ShopDataset
from tillbook.session import session_settings


def test_deduplication_keeps_first_record_with_non_null_keys_regardless_of_partitioning(
    spark,
):
    rows = [
        make_customer(" C1 ", "late copy", _row_order=9),
        make_customer(
            "C1", "\to'neil mary-JANE\t", "+91 55500-00001", " south", _row_order=4
        ),
        make_customer("C1", "no number", None, _row_order=1),
        make_customer("", None, "none", None, _row_order=2),
    ]
    for num_partitions in (1, 3):
        raw_df = make_raw_df(spark, "raw_customers", rows).repartition(num_partitions)
        assert_rows_equal(
            cleaning.clean_customers(raw_df),
            [
                ("C1", "O'Neil Mary-Jane", "915550000001", "South"),
                ("", None, "", "Unknown"),
            ],
        )


def test_clean_customers_is_idempotent(spark, awkward_shop):
    cleaned_df = ShopDataset(spark, awkward_shop).customers
    assert_rows_equal(
        cleaned_customers(spark, [make_customer(*row) for row in rows_of(cleaned_df)]),
        cleaned_df,
    )


def test_duplicate_conflicts_only_if_it_differs_after_cleaning(spark):
    rows = [
        make_customer(name=None),
        make_customer(name=None, region="WEST "),
        make_customer(),
        make_customer(None),
    ]
    rejected_df = cleaning.rejected_customers(make_raw_df(spark, "raw_customers", rows))
    assert_rows_equal(
        rejected_df.select("_row_order", "reason", "kept_row_order", "conflicts"),
        [
            (1, "duplicate_id", 0, False),
            (2, "duplicate_id", 0, True),
            (3, "missing_key", None, None),
        ],
    )


def test_each_line_is_kept_or_rejected_by_first_failed_rule(spark):
    rows = [
        line("on time", time="2026-01-05T00:00:00Z"),
        line("", mobile="", sku=None),
        line("missing_key", time=None, count="0"),
        line("bad_count", count="0.00004", amount="-5"),
        line("bad_amount", amount=None, time="soon"),
        line("bad_time", time=""),
        line("future_time", time="2026-01-05T00:00:00.000001"),
    ]
    raw_df = make_raw_df(spark, "raw_order_lines", rows * 2)
    assert_rows_equal(
        cleaning.clean_orders(raw_df, RUN_TIME).select("order_id"),
        [("on time",), ("",)] * 2,
    )
    assert_rows_equal(
        cleaning.rejected_order_lines(raw_df, RUN_TIME).select("order_id", "reason"),
        [(reason, reason) for reason in cleaning.REJECTION_REASONS] * 2,
    )


def test_cleaning_does_not_depend_on_ansi_mode(spark, awkward_shop):
    ansi_rows = rows_of(ShopDataset(spark, awkward_shop).silver.silver_orders)
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_rows_equal(
            ShopDataset(spark, awkward_shop).silver.silver_orders, ansi_rows
        )


def test_extra_columns_pass_through_with_normalized_names(spark):
    extra_columns = {" Loyalty.Tier ": "gold", "_batch": "7", "REGION ": "its own"}
    raw_df = spark.createDataFrame(
        [{**make_customer(), "_row_order": 0, **extra_columns}]
    )
    assert cleaning.clean_customers(raw_df).first().asDict() == {
        **make_customer(),
        "loyalty.tier": "gold",
        "source_region": "its own",
    }


def test_extra_fields_are_flattened_into_columns(spark):
    extra_fields = [
        {"Tier": "a", "_trace": "x"},
        {"Tier": "", " tier ": "b"},
        {" tier ": "", "Id": "c"},
    ]
    bronze_df = spark.createDataFrame(
        enumerate(extra_fields), "id int, extra_fields map<string,string>"
    )
    flattened_df = columns.flatten_extra_fields(bronze_df)
    assert flattened_df.columns == ["id", "source_id", "tier"]
    assert_rows_equal(flattened_df, [(0, None, "a"), (1, None, "b"), (2, "c", "")])


def test_flatten_coalesces_case_variants_of_many_fields(spark):
    extra_fields = [
        {f"{prefix}{n:03d}": prefix for n in range(150)} for prefix in ("note", "Note")
    ]
    bronze_df = spark.createDataFrame(
        enumerate(extra_fields), "id int, extra_fields map<string,string>"
    )
    flattened_df = columns.flatten_extra_fields(bronze_df)
    assert flattened_df.columns == ["id", *extra_fields[0]]
    assert_rows_equal(
        flattened_df, [(n, *fields.values()) for n, fields in enumerate(extra_fields)]
    )


def test_enrichment_uses_inclusive_lower_bin_bounds_and_iso_weeks(spark):
    cases = {
        ("2024-12-30T00:00", "99.99"): (2024, 1, "Night", "Small"),
        ("2021-01-01T06:00", "100"): (2021, 53, "Morning", "Medium"),
        ("2021-01-04T12:00", "500"): (2021, 1, "Afternoon", "Large"),
        ("2021-01-04T18:00", "1000"): (2021, 1, "Evening", "VIP"),
    }
    lines = cleaned_lines(
        spark, [line(time=time, amount=amount) for time, amount in cases]
    )
    silver_df = enrichment.enrich_orders(lines, None, RUN_TIME)
    assert "region" not in silver_df.columns
    derived_df = silver_df.select(
        "order_year", "order_week", "time_of_day", "order_size_category"
    )
    assert_rows_equal(derived_df, cases.values())


def test_customer_column_is_suffixed_on_name_collision(spark):
    lines = spark.createDataFrame(
        [("5550000001", "depot")], "mobile_number string, region string"
    )
    joined_row = enrichment.add_customer_context(
        lines, cleaned_customers(spark, [make_customer()])
    ).first()
    assert (joined_row.region, joined_row.region_customer) == ("depot", "West")


def test_all_customer_checks_detect_violations(spark):
    rows = [
        make_customer("a"),
        make_customer("a", mobile="5550000001\n"),
        *[make_customer(*[None] * 4)] * 2,
    ]
    results = quality.run_checks(
        make_raw_df(spark, "raw_customers", rows), quality.customer_checks()
    )
    assert {
        row.check_name: (row.status, row.violation_count) for row in results.collect()
    } == {
        "customer_id_completeness": ("FAIL", 2),
        "customer_name_completeness": ("FAIL", 2),
        "mobile_number_completeness": ("FAIL", 2),
        "region_completeness": ("FAIL", 2),
        "customer_id_uniqueness": ("FAIL", 2),
        "mobile_format": ("FAIL", 3),
        "region_validation": ("FAIL", 2),
    }


def test_all_order_checks_detect_violations(spark):
    rows = [line(*[None] * 6), line(count="0", amount="-1", time="2030-01-01")]
    typed_df = cleaning.typed_lines(make_raw_df(spark, "raw_order_lines", rows))
    results = quality.run_checks(typed_df, quality.order_checks(RUN_TIME))
    assert_rows_equal(
        results.select("status", "violation_count"), [("FAIL", 1)] * 7 + [("WARN", 1)]
    )


def test_price_bounds_are_exact(spark):
    cases = {
        ("0.03", "3"): False,
        ("0.0299", "3"): True,
        ("30000", "3"): False,
        ("30000.0001", "3"): True,
        ("5", "0"): True,
        ("0", "0"): False,
        ("-5", "1"): True,
        ("-5", "-1"): False,
    }
    rows = [(Decimal(amount), Decimal(count)) for amount, count in cases]
    typed_df = spark.createDataFrame(
        rows, "total_amount decimal(18,4), sku_count decimal(18,4)"
    )
    assert rows_of(typed_df.select(quality.has_implausible_price())) == [
        (v,) for v in cases.values()
    ]


def test_warnings_do_not_count_as_passed_and_any_failed_dataset_fails_run(spark):
    customers = cleaned_customers(spark, [make_customer(name=None, mobile="555")])
    lines = cleaned_lines(spark, [line(amount="10000.01")])
    assert_rows_equal(
        quality.summarize_checks(quality.check_datasets(customers, lines, RUN_TIME)),
        [
            ("customers", 1, 7, 5, 1, "FAIL", "FAIL"),
            ("orders", 1, 8, 7, 0, "PASS", "FAIL"),
        ],
    )
