"""Customer change tracking and slowly changing dimension (SCD Type 2) history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_month
from tillbook.operators import cleaning
from tillbook.operators.cleaning import CUSTOMER_DETAILS
from tillbook.operators.totals import UNMATCHED
from tillbook.scaling.intervals import as_of_join, build_min_value_timeline
from tillbook.scaling.windows import (
    next_non_null,
    previous_non_null,
    apply_window_functions,
    running_sum,
    slice_groups,
)
from tillbook.schema import CUSTOMER_FIELDS

# These columns determine which update is the latest, regardless of arrival order.
UPDATE_ORDER_COLUMNS = ("exported_at", "update_no")

_ALWAYS_BEFORE, _FOREVER = -(2**63), 2**63 - 1


def clean_updates(raw_updates: DataFrame) -> DataFrame:
    """Drop updates missing a customer ID or mobile number and standardize the customer fields."""
    valid_updates = cleaning.drop_missing_keys(raw_updates, cleaning.CUSTOMER_KEYS)
    standardized = valid_updates.withColumns(cleaning.standard_customer_fields())
    return standardized.select(*CUSTOMER_FIELDS, *UPDATE_ORDER_COLUMNS)


def get_latest_updates(updates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest cleaned update for each key."""
    sort_key = F.struct(*UPDATE_ORDER_COLUMNS)
    latest_values = (
        F.max_by(name, sort_key).alias(name)
        for name in updates.columns
        if name not in keys
    )
    return updates.groupBy(*keys).agg(*latest_values).select(*updates.columns)


def classify_upsert_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each customer after an upsert with its `action`: inserted, updated or unchanged."""
    details = F.struct(*CUSTOMER_DETAILS)
    previous_details = F.col("_earlier")
    action = F.when(previous_details.isNull(), "inserted").when(
        previous_details != details, "updated"
    )
    return (
        after.join(
            before.select("customer_id", details.alias("_earlier")),
            "customer_id",
            "left",
        )
        .withColumn("action", action.otherwise("unchanged"))
        .drop("_earlier")
    )


def changed_numbers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the mobile numbers whose customers differ in name or region between two snapshots.

    `_customers` is the number's customer count in `before`.
    """
    compared_columns = ("mobile_number", "customer_name", "region")
    old_rows, new_rows = (
        customers.select(*compared_columns, F.lit(is_old).alias("is_old"))
        for customers, is_old in ((before, True), (after, False))
    )
    old_count = F.count_if("is_old")
    new_count = F.count_if(~F.col("is_old"))
    return (
        old_rows.union(new_rows)
        .groupBy(*compared_columns)
        .agg(old_count.alias("had"), (old_count != new_count).alias("differs"))
        .groupBy("mobile_number")
        .agg(F.sum("had").alias("_customers"), F.bool_or("differs").alias("differs"))
        .filter("differs")
        .drop("differs")
    )


def customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with each version valid over [`valid_from`, `valid_to`).

    A null bound is open-ended. The row in `customers` is the first version, and no-op updates do
    not create a version. Each ID's rows are processed in slices to handle skew, since a
    placeholder ID can account for a large share of all updates.
    """
    partition_keys = ["customer_id"]
    details = F.struct(*CUSTOMER_DETAILS)
    latest_per_export = get_latest_updates(
        updates, "customer_id", "exported_at"
    ).select(*CUSTOMER_FIELDS, F.col("exported_at").alias("valid_from"))
    records = latest_per_export.unionByName(
        customers.select(*CUSTOMER_FIELDS), allowMissingColumns=True
    )
    sliced = slice_groups(records, partition_keys, [F.asc_nulls_first("valid_from")])
    with_previous = apply_window_functions(
        sliced, partition_keys, previous=previous_non_null(details)
    )
    versions = apply_window_functions(
        with_previous.filter(~F.col("previous").eqNullSafe(details)),
        partition_keys,
        version_no=running_sum(F.lit(1)),
        valid_to=next_non_null(F.col("valid_from")),
    )
    return versions.select(
        "customer_id",
        F.col("version_no").cast("int"),
        *CUSTOMER_DETAILS,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def point_in_time_regional_revenue(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by the customer's region as of each order line's timestamp.

    If several customers shared the mobile number at that time, the lowest ID is used, so every
    cleaned line counts exactly once. Lines with no customer at that time count as Unmatched.
    """
    validity_intervals = history.filter(F.col("mobile_number") != "").select(
        "mobile_number",
        F.coalesce(F.unix_micros("valid_from"), F.lit(_ALWAYS_BEFORE)).alias("start"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(_FOREVER)).alias("end"),
        F.struct("customer_id", "version_no", "region").alias("value"),
    )
    timeline = build_min_value_timeline(validity_intervals, "mobile_number").withColumn(
        "region", F.coalesce("value.region", F.lit(UNMATCHED))
    )
    sales = lines.groupBy(
        "mobile_number", F.unix_micros("order_date_time").alias("time")
    ).agg(F.count("*").alias("line_count"), F.sum("total_amount").alias("revenue"))
    return (
        as_of_join(sales, timeline, "mobile_number", "time", "region")
        .groupBy(
            utc_month(F.timestamp_micros("time")).alias("month"),
            F.coalesce("region", F.lit(UNMATCHED)).alias("region"),
        )
        .agg(F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue"))
    )
