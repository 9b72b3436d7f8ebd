"""Tests for column expressions. The malformed values are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import rows_of
from tillbook.functions import dates, numbers, parsing, text

# Letters with special case mappings, digits from several scripts, and assorted Unicode whitespace.
ALPHABET = "abZ'-. 2\t\n\xa0\N{IDEOGRAPHIC SPACE}\N{EM SPACE}éÖßǆжЖक中५🌼"


def apply(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [result for (result,) in rows_of(df.select(expression(F.col("value"))))]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, apply(spark, expression, cases))) == cases


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(ALPHABET, max_size=10), min_size=40, max_size=40))
def test_text_functions_match_python(spark, values):
    funcs = (text.strip, text.title_case, text.digits_only, text.word_count)
    actual = apply(
        spark, lambda value: F.struct(*(func(value) for func in funcs)), values
    )
    assert actual == [
        (v.strip(), v.title(), re.sub(r"\D", "", v), len(v.split())) for v in values
    ]


def test_title_case_starts_a_word_after_any_uncased_character(spark):
    cases = {
        "d'avo kel-RIN 2nd": "D'Avo Kel-Rin 2Nd",
        "中a": "中A",
        "a  b": "A  B",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.title_case, cases)


def test_local_number_requires_ten_digits(spark):
    assert_expression_results(
        spark, text.local_number, {"915550000001": "5550000001", "555000001": None}
    )


def test_parse_decimal_accepts_valid_input(spark):
    cases = {
        "2.5": "2.5",
        "+1": "1",
        "-5": "-5",
        "1e3": "1000",
        "15E-1": "1.5",
        ".5": "0.5",
        "5.": "5",
        "007": "7",
        "0.00005": "0.0001",
        "0.00004": "0",
        "0e50": "0",
        "1e-999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    assert_expression_results(
        spark,
        parsing.parse_decimal,
        {raw: Decimal(value) for raw, value in cases.items()},
    )


def test_parse_decimal_returns_null_for_invalid_input(spark):
    malformed = [
        None,
        "",
        ".",
        "e3",
        "two",
        "1,000",
        "NaN",
        "inf",
        "1d",
        "0x10",
        "५",
        "1 2",
        "--1",
    ]
    overflowing = ["1e14", "99999999999999.99995", "1e999999999"]
    assert_expression_results(
        spark, parsing.parse_decimal, dict.fromkeys(malformed + overflowing)
    )


def test_parse_timestamp_accepts_valid_input(spark):
    cases = {
        "2021-03-04": datetime(2021, 3, 4),
        "2021-03-04 05:06": datetime(2021, 3, 4, 5, 6),
        "2021-03-04T05:06Z": datetime(2021, 3, 4, 5, 6),
        "2021-03-04T01:00:00+05:30": datetime(2021, 3, 3, 19, 30),
        "2021-03-04T23:45-00:30": datetime(2021, 3, 5, 0, 15),
        "2021-03-04T05:06:07.9999999": datetime(2021, 3, 4, 5, 6, 7, 999999),
        "2024-02-29T00:00:00.5-04:00": datetime(2024, 2, 29, 4, 0, 0, 500000),
        # This time falls in a DST gap in the session time zone.
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "1500-01-01": datetime(1500, 1, 1),
    }
    assert_expression_results(spark, parsing.parse_timestamp, cases)


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    values = [None, "", "pending", "2021", "2021-3-4", "12:30:00", "04/03/2021 10:00"]
    out_of_range = [
        "2021-02-30",
        "0000-01-01",
        "2021-03-04T24:00:00",
        "2021-03-04T10:00:60",
    ]
    malformed = [
        "2021-03-04Z",
        "2021-03-04T10",
        "2021-03-04  10:00",
        "2021-03-04T10:00+0530",
    ]
    assert_expression_results(
        spark, parsing.parse_timestamp, dict.fromkeys(values + out_of_range + malformed)
    )


def test_date_parts_use_utc(spark):
    rng = random.Random(1)
    minutes = rng.sample(range(40_000_000), 300)
    times = [datetime(1960, 1, 1) + timedelta(minutes=minute) for minute in minutes]
    times += [datetime(2025, 1, 1), datetime(9999, 12, 31, 23, 59, 59, 999999)]

    def extract_date_parts(value):
        time = parsing.parse_timestamp(value)
        day = dates.utc_date(time)
        month_start = dates.month_start(dates.month_number(day))
        labels = dates.month_key(day), dates.weekday_name(day)
        return F.struct(day, dates.utc_hour(time), *labels, month_start)

    assert apply(spark, extract_date_parts, [time.isoformat() for time in times]) == [
        (t.date(), t.hour, f"{t:%Y-%m}", f"{t:%A}", date(t.year, t.month, 1))
        for t in times
    ]


def test_elapsed_days_counts_24_hour_periods_not_calendar_days(spark):
    start = dates.timestamp_literal(datetime(2025, 1, 1, 23))
    cases = {
        "2025-01-03T01:00": 1,
        "2025-01-02T23:00": 1,
        "2025-01-02T22:59:59.999999": 0,
    }
    assert_expression_results(
        spark,
        lambda end: dates.elapsed_days(start, parsing.parse_timestamp(end)),
        cases,
    )


def test_format_currency_rounds_half_to_even(spark):
    cases = {
        "1234.5": "₹1,234",
        "1235.5": "₹1,236",
        "1234567.5001": "₹1,234,568",
        "0.4": "₹0",
    }
    assert_expression_results(
        spark,
        lambda value: numbers.format_currency(parsing.parse_decimal(value)),
        cases,
    )
