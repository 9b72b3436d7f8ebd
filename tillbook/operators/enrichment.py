"""Enrich cleaned customers and order lines to build the two silver tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_literal, utc_date, utc_hour, weekday_name
from tillbook.functions.numbers import bucket, safe_divide
from tillbook.functions.text import digits_only, named, word_count
from tillbook.scaling.joins import skew_left_join, find_hot_keys
from tillbook.schema import ORDER_MONTH
from tillbook.session import built_once

ENRICHMENT_VERSION = "1.0"

# Maps each region to its reporting group.
REGION_GROUPS = {
    "North": "Northern",
    "South": "Southern",
    "East": "Eastern",
    "West": "Western",
    "Unknown": "Other",
}
# Inclusive lower bound of each bucket: amount for order size, hour for time of day.
ORDER_SIZE_BUCKETS = ((0, "Small"), (100, "Medium"), (500, "Large"), (1000, "VIP"))
TIME_OF_DAY_BUCKETS = ((0, "Night"), (6, "Morning"), (12, "Afternoon"), (18, "Evening"))

CUSTOMER_ATTRIBUTES = ("customer_name", "region", "region_group")


def region_group(region: Column) -> Column:
    """Map a cleaned region to its reporting group, preserving nulls."""
    return F.coalesce(
        *(F.when(region == name, group) for name, group in REGION_GROUPS.items())
    )


@built_once
def customer_features() -> dict[str, Column]:
    """Return the derived silver columns for a cleaned customer."""
    return {
        "name_length": F.length("customer_name"),
        "word_count": word_count(F.col("customer_name")),
        "region_group": region_group(F.col("region")),
    }


@built_once
def calendar_features() -> dict[str, Column]:
    """Return the UTC date parts of the order timestamp, using ISO weeks and calendar years."""
    order_time = F.col("order_date_time")
    order_date = utc_date(order_time)
    return {
        "order_date": order_date,
        "order_year": F.year(order_date),
        "order_month": F.month(order_date),
        "order_quarter": F.quarter(order_date),
        "order_day": F.dayofmonth(order_date),
        "order_day_of_week": weekday_name(order_date),
        "order_hour": utc_hour(order_time),
        "order_week": F.weekofyear(order_date),
    }


@built_once
def line_features() -> dict[str, Column]:
    """Return the derived silver columns for a cleaned order line."""
    calendar = calendar_features()
    return {
        **calendar,
        "avg_item_price": safe_divide(F.col("total_amount"), F.col("sku_count")),
        "order_size_category": bucket(F.col("total_amount"), ORDER_SIZE_BUCKETS),
        "time_of_day": bucket(calendar["order_hour"], TIME_OF_DAY_BUCKETS),
    }


def add_enrichment_metadata(rows: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Add audit columns with the enrichment timestamp and rule version."""
    return rows.withColumns(
        {
            "_enriched_at": timestamp_literal(run_time),
            "_enrichment_version": F.lit(ENRICHMENT_VERSION),
        }
    )


def busy_numbers(lines: DataFrame) -> list[str]:
    """Return the cleaned mobile numbers that are hot keys. Accepts raw, unparsed lines."""
    return find_hot_keys(
        lines.select("mobile_number"), digits_only(F.col("mobile_number"))
    )


def add_customer_context(
    lines: DataFrame, customers: DataFrame, busy: Sequence[str] = ()
) -> DataFrame:
    """Left join customer name and region onto order lines by mobile number.

    A number shared by k customers fans out to k rows; an unmatched number yields one row with
    nulls. Customer attributes that collide with a line column get the suffix `_customer`. Hot keys
    in `busy` are salted by order id to spread them across tasks, which does not change the result.
    """
    attribute_columns = [
        F.col(name).alias(f"{name}_customer" if name in lines.columns else name)
        for name in CUSTOMER_ATTRIBUTES
        if name in customers.columns
    ]
    customer_lookup = customers.select(
        "customer_id", "mobile_number", *attribute_columns
    )
    return skew_left_join(
        lines,
        customer_lookup,
        "mobile_number",
        "customer_id",
        busy=busy,
        spread_by="order_id",
    )


def enrich_customers(customers: DataFrame, run_time: datetime) -> DataFrame:
    """Build the silver customer table from cleaned customers."""
    return add_enrichment_metadata(customers.withColumns(customer_features()), run_time)


def enrich_orders(
    lines: DataFrame,
    customers: DataFrame | None,
    run_time: datetime | Column,
    by_month: bool = False,
    busy: Sequence[str] = (),
) -> DataFrame:
    """Build the silver order table from cleaned lines and, optionally, silver customers.

    `by_month` rebalances partitions by month so that writes produce fewer, larger files. Derived
    columns are added last to keep the shuffled rows narrow. `busy` takes the hot keys from
    `busy_numbers`, as in `add_customer_context`.
    """
    features = line_features()
    joined = (
        lines if customers is None else add_customer_context(lines, customers, busy)
    )
    customer_columns = joined.columns[len(lines.columns) :]
    if by_month:
        partition_columns = {name: features[name] for name in ORDER_MONTH}
        joined = joined.withColumns(partition_columns).hint("rebalance", *ORDER_MONTH)
    line_columns = dict.fromkeys([*lines.columns, *features])
    return add_enrichment_metadata(
        joined.withColumns(features).select(
            *map(named, line_columns), *customer_columns
        ),
        run_time,
    )
