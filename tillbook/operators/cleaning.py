"""Clean raw customers and order lines, and report a rejection reason for every dropped row."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_literal
from tillbook.functions.parsing import day_first_to_iso, parse_decimal, parse_timestamp
from tillbook.functions.text import digits_only, named, strip, title_case
from tillbook.operators.columns import drop_metadata, normalize_column_names
from tillbook.scaling.joins import skew_join
from tillbook.schema import CUSTOMER_FIELDS
from tillbook.session import built_once

# Valid sales regions, and the fallback for any other value.
REGIONS = ("North", "South", "East", "West")
UNKNOWN_REGION = "Unknown"

CUSTOMER_KEYS = ("customer_id", "mobile_number")
CUSTOMER_DETAILS = ("customer_name", "mobile_number", "region")
LINE_KEYS = ("order_id", "mobile_number", "order_date_time")
REJECTION_REASONS = (
    "missing_key",
    "bad_count",
    "bad_amount",
    "bad_time",
    "future_time",
)

_FIELD_PARSERS = {
    "order_date_time": parse_timestamp,
    "sku_count": parse_decimal,
    "total_amount": parse_decimal,
}


def _all_not_null(column_names: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def drop_missing_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Empty strings are not treated as missing."""
    return rows.filter(_all_not_null(keys))


def keep_first(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the first row by `order_by`.

    `order_by` must break ties between rows that differ. Using an aggregation reduces hot keys on
    the map side before the shuffle.
    """
    sort_key = F.struct(*order_by)
    value_columns = [name for name in rows.columns if name != key]
    deduplicated = rows.groupBy(key).agg(
        *(F.min_by(named(name), sort_key).alias(name) for name in value_columns)
    )
    return deduplicated.select(*map(named, rows.columns))


def standard_region(text: Column) -> Column:
    """Normalize a region's case and whitespace, mapping values outside `REGIONS` to Unknown."""
    region = F.initcap(strip(text))
    return F.when(region.isin(*REGIONS), region).otherwise(UNKNOWN_REGION)


@built_once
def standard_customer_fields() -> dict[str, Column]:
    """Return the cleaning expression for each raw customer field."""
    return {
        "customer_id": strip(F.col("customer_id")),
        "customer_name": title_case(strip(F.col("customer_name"))),
        "mobile_number": digits_only(F.col("mobile_number")),
        "region": standard_region(F.col("region")),
    }


def get_export_order_columns(raw_customers: DataFrame) -> list[str]:
    """Return the sort columns for raw customers: `_row_order`, else source file and record index."""
    if "_row_order" in raw_customers.columns:
        return ["_row_order"]
    return ["_source_file", "_record_index"]


def clean_customers(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """Standardize customers and deduplicate by id, keeping the first exported row with both keys.

    Metadata columns are dropped, except those from `get_export_order_columns` if `keep_order` is
    set. Other extra columns are passed through.
    """
    sort_columns = get_export_order_columns(raw)
    return (
        raw.transform(drop_metadata, keep=sort_columns)
        .transform(normalize_column_names)
        .transform(drop_missing_keys, CUSTOMER_KEYS)
        .withColumns(standard_customer_fields())
        .transform(keep_first, "customer_id", sort_columns)
        .drop(*(() if keep_order else sort_columns))
    )


def rejected_customers(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_customers` drops, with original values and a `reason`.

    Each duplicate also references the row kept for its id. `conflicts` flags whether the two still
    differ after cleaning, in which case they need manual review.
    """
    sort_columns = get_export_order_columns(raw)
    sort_key = (
        F.col(sort_columns[0]) if len(sort_columns) == 1 else F.struct(*sort_columns)
    )
    cleaned_fields = standard_customer_fields()
    details = F.struct(*(cleaned_fields[name].alias(name) for name in CUSTOMER_DETAILS))
    has_keys = _all_not_null(CUSTOMER_KEYS)

    rows = raw.select(*sort_columns, *CUSTOMER_FIELDS)
    keyed_rows = rows.filter(has_keys).withColumn("_id", cleaned_fields["customer_id"])
    retained_rows = (
        keyed_rows.groupBy("_id")
        .agg(
            F.min(sort_key).alias("kept_row_order"),
            F.min_by(details, sort_key).alias("_kept_details"),
            F.count("*").alias("_rows"),
        )
        .filter(F.col("_rows") > 1)
    )
    duplicates = (
        skew_join(keyed_rows, retained_rows, "_id")
        .filter(sort_key != F.col("kept_row_order"))
        .select(
            *rows.columns,
            F.lit("duplicate_id").alias("reason"),
            "kept_row_order",
            (details != F.col("_kept_details")).alias("conflicts"),
        )
    )
    missing_key_rows = rows.filter(~has_keys).withColumn("reason", F.lit("missing_key"))
    return duplicates.unionByName(missing_key_rows, allowMissingColumns=True)


@built_once
def _stripped_values() -> dict[str, Column]:
    return {f"_{name}": strip(F.col(name)) for name in _FIELD_PARSERS}


@built_once
def _parsed_values() -> dict[str, Column]:
    values = (
        parser(F.col(f"_{name}")).alias(name) for name, parser in _FIELD_PARSERS.items()
    )
    # Predicate pushdown would inline the parsing into every filter on these values. Spark does not
    # push them below a generator, so exploding a one-element array parses each value only once.
    return {"_values": F.explode(F.array(F.struct(*values)))}


@built_once
def _standard_line_fields() -> dict[str, Column]:
    return {
        "order_id": strip(F.col("order_id")),
        "mobile_number": digits_only(F.col("mobile_number")),
        "sku_id": strip(F.col("sku_id")),
        **{name: F.col("_values")[name] for name in _FIELD_PARSERS},
    }


def _with_parsed_values(raw: DataFrame) -> DataFrame:
    """Add a `_values` struct with the parsed timestamp, count and amount."""
    stripped_columns = _stripped_values()
    return (
        raw.withColumns(stripped_columns)
        .withColumns(_parsed_values())
        .drop(*stripped_columns)
    )


def _standardize_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.withColumns(_standard_line_fields()).drop("_values")


def typed_lines(raw: DataFrame) -> DataFrame:
    """Standardize strings and parse numbers and timestamps; unparseable values become null."""
    return _standardize_lines(_with_parsed_values(raw))


def keep_valid_lines(typed: DataFrame) -> DataFrame:
    """Keep typed lines with a positive count, a positive amount and a non-null timestamp."""
    is_positive = (F.col("sku_count") > 0) & (F.col("total_amount") > 0)
    return typed.filter(is_positive & F.col("order_date_time").isNotNull())


def drop_future_lines(typed: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Keep typed lines with a timestamp at or before `run_time`."""
    return typed.filter(F.col("order_date_time") <= timestamp_literal(run_time))


def clean_orders(
    raw: DataFrame, run_time: datetime | Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid order lines, typed, without deduplicating or shuffling.

    Metadata columns are dropped, except those in `keep`. Other extra columns are passed through.
    """
    return (
        raw.transform(drop_metadata, keep=keep)
        .transform(normalize_column_names)
        .transform(drop_missing_keys, LINE_KEYS)
        .transform(typed_lines)
        .transform(keep_valid_lines)
        .transform(drop_future_lines, run_time)
    )


def _with_rejection_reason(raw: DataFrame, run_time: datetime | Column) -> DataFrame:
    values = F.col("_values")
    # Validation rules, in the same order as REJECTION_REASONS.
    rules = (
        _all_not_null(LINE_KEYS),
        values["sku_count"] > 0,
        values["total_amount"] > 0,
        values["order_date_time"].isNotNull(),
        values["order_date_time"] <= timestamp_literal(run_time),
    )
    failures = (
        F.when(rule, None).otherwise(reason)
        for reason, rule in zip(REJECTION_REASONS, rules, strict=True)
    )
    return _with_parsed_values(raw).withColumn("reason", F.coalesce(*failures))


def validate_lines(raw: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Return all lines, typed, with the first applicable rejection `reason` (null if valid)."""
    return _standardize_lines(_with_rejection_reason(raw, run_time))


def rejected_order_lines(raw: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Return the raw lines that `clean_orders` drops, with the first applicable `reason`."""
    validated = _with_rejection_reason(raw, run_time)
    return validated.filter(F.col("reason").isNotNull()).drop("_values")


def recover_day_first_lines(rejected_lines: DataFrame, run_time: datetime) -> DataFrame:
    """Recover the `rejected_order_lines` that are valid when their date is parsed as dd/MM/yyyy.

    Cleaning never assumes this format because it is ambiguous: 01/02/2025 could also be in January.
    """
    iso_timestamp = day_first_to_iso(strip(F.col("order_date_time")))
    return clean_orders(
        rejected_lines.drop("reason").withColumn("order_date_time", iso_timestamp),
        run_time,
    )
