"""Data quality checks. They only report violations and never drop rows or abort a run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_literal
from tillbook.functions.text import MOBILE_DIGITS
from tillbook.operators.cleaning import REGIONS, UNKNOWN_REGION
from tillbook.schema import CUSTOMER_FIELDS
from tillbook.storage.scratch import checkpoint

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Plausible unit price range; both bounds are inclusive.
MIN_UNIT_PRICE = Decimal("0.01")
MAX_UNIT_PRICE = Decimal("10000")

_MANDATORY_LINE_FIELDS = (
    "order_id",
    "mobile_number",
    "order_date_time",
    "total_amount",
)


@dataclass(frozen=True)
class Check:
    """An aggregate expression that counts violations, and the status to report if there are any."""

    name: str
    violations: Column
    severity: str = FAIL


def complete(field: str) -> Check:
    """Check that the field is never null."""
    return Check(f"{field}_completeness", F.count_if(F.col(field).isNull()))


def check_unique(field: str) -> Check:
    """Check that the field has no duplicates, treating null as a value."""
    return Check(
        f"{field}_uniqueness", F.count("*") - F.count_distinct(F.struct(field))
    )


def check_pattern(name: str, field: str, pattern: str) -> Check:
    """Check that the field fully matches a regular expression. Nulls are violations."""
    return Check(
        name, F.count("*") - F.count_if(F.col(field).rlike(rf"\A(?:{pattern})\z"))
    )


def check_allowed_values(name: str, field: str, allowed_values: Sequence[str]) -> Check:
    """Check that the field is one of the allowed values. Nulls are violations."""
    return Check(name, F.count("*") - F.count_if(F.col(field).isin(*allowed_values)))


def check_positive(name: str, field: str) -> Check:
    """Check that the field is greater than 0. Nulls are ignored."""
    return Check(name, F.count_if(F.col(field) <= 0))


def check_not_after(name: str, field: str, cutoff: datetime) -> Check:
    """Check that the field is no later than `cutoff`. Nulls are ignored."""
    return Check(name, F.count_if(F.col(field) > timestamp_literal(cutoff)))


def has_implausible_price() -> Column:
    """Return whether a typed order line's unit price is outside the plausible range.

    Multiplying instead of dividing avoids rounding and flags a nonzero amount with zero units.
    """
    units = F.abs("sku_count")
    amount = F.when(F.col("sku_count") < 0, -F.col("total_amount")).otherwise(
        F.col("total_amount")
    )
    return ~amount.between(units * F.lit(MIN_UNIT_PRICE), units * F.lit(MAX_UNIT_PRICE))


def customer_checks() -> list[Check]:
    """Return the seven checks for the customer table."""
    return [
        *map(complete, CUSTOMER_FIELDS),
        check_unique("customer_id"),
        check_pattern(
            "mobile_format", "mobile_number", rf"\p{{Nd}}{{{MOBILE_DIGITS}}}"
        ),
        check_allowed_values("region_validation", "region", (*REGIONS, UNKNOWN_REGION)),
    ]


def order_checks(run_time: datetime) -> list[Check]:
    """Return the eight checks for typed order lines."""
    return [
        *map(complete, _MANDATORY_LINE_FIELDS),
        check_positive("positive_amounts", "total_amount"),
        check_positive("positive_counts", "sku_count"),
        check_not_after("date_validation", "order_date_time", run_time),
        Check("price_consistency", F.count_if(has_implausible_price()), WARN),
    ]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in a single scan and return the status and violation count of each."""
    results = F.array(
        *(
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.when(check.violations == 0, PASS)
                .otherwise(check.severity)
                .alias("status"),
                check.violations.alias("violation_count"),
                F.count("*").alias("total_records"),
            )
            for check in checks
        )
    )
    return df.agg(results.alias("results")).select(F.inline("results"))


def check_datasets(
    customers: DataFrame, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Run all fifteen customer and order checks, labeling each result with its `dataset`."""
    customer_results = run_checks(customers, customer_checks())
    order_results = run_checks(lines, order_checks(run_time))
    return customer_results.select(
        F.lit("customers").alias("dataset"), "*"
    ).unionByName(order_results.select(F.lit("orders").alias("dataset"), "*"))


def describe_issues(results: DataFrame) -> DataFrame:
    """Add the valid mobile count, issue message and dataset status to `check_datasets` results."""
    check_name = F.col("check_name")
    violations = F.col("violation_count")
    is_failed = F.col("status") == FAIL
    field = F.regexp_extract(check_name, "(.*)_completeness$", 1)
    null_message = F.format_string("%s has %d null values", field, violations)
    duplicate_message = F.format_string("Found %d duplicate customer IDs", violations)
    issue = F.when(field != "", null_message).when(
        check_name == "customer_id_uniqueness", duplicate_message
    )
    any_failed = F.bool_or(is_failed).over(Window.partitionBy("dataset"))
    return results.withColumns(
        {
            "valid_count": F.when(
                check_name == "mobile_format", F.col("total_records") - violations
            ),
            "issue": F.when(is_failed, issue),
            "dataset_status": F.when(any_failed, FAIL).otherwise(PASS),
        }
    )


def summarize_checks(results: DataFrame) -> DataFrame:
    """Summarize `check_datasets` results per dataset, with its status and the overall status.

    A warning neither counts as a pass nor fails the dataset. Only failed completeness and
    uniqueness checks count as issues.
    """
    is_failed = F.col("status") == FAIL
    is_issue = is_failed & F.col("check_name").rlike("_(completeness|uniqueness)$")
    summary = results.groupBy("dataset").agg(
        F.max("total_records").alias("total_records"),
        F.count("*").alias("total_checks"),
        F.count_if(F.col("status") == PASS).alias("checks_passed"),
        F.count_if(is_issue).alias("issues_count"),
        F.when(F.bool_or(is_failed), FAIL).otherwise(PASS).alias("status"),
    )
    summary = checkpoint(summary)
    any_failed = summary.agg(F.bool_or(is_failed)).scalar()
    return summary.withColumn(
        "overall_status", F.when(any_failed, FAIL).otherwise(PASS)
    )
