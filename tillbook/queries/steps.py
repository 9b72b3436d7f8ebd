"""Queries that run individual pipeline steps, to inspect a rule's effect before relying on it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import dates, parsing, text
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import (
    cleaning,
    columns,
    dashboard,
    enrichment,
    kpis,
    quality,
    sql_kpis,
    totals,
    trends,
)
from tillbook.queries.shop import RUN_TIME, ShopDataset
from tillbook.scaling.joins import union_all
from tillbook.schema import CUSTOMER_FIELDS, ORDER_FIELDS


def _profile_cleaning_rule(
    df: DataFrame, column_name: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Count rows per distinct raw value of a column and apply `rule` to each trimmed value."""
    value_counts = df.groupBy(F.col(column_name).alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    return value_counts.withColumn("value", rule(text.strip(F.col("raw_value"))))


def _count_by_features(
    df: DataFrame, features: dict[str, Column], *names: str
) -> DataFrame:
    """Count rows per combination of the named features, or of all features if none are named."""
    group_columns = (features[name].alias(name) for name in names or features)
    return df.groupBy(*group_columns).agg(F.count("*").alias("row_count"))


def _typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_lines(
        ShopDataset(spark, data_dir).raw_lines.select(*ORDER_FIELDS)
    )


# Value cleaning


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw SKU ID with its trimmed value."""
    return _profile_cleaning_rule(
        ShopDataset(spark, data_dir).raw_lines, "sku_id", lambda stripped: stripped
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw customer name with its title-cased value."""
    return _profile_cleaning_rule(
        ShopDataset(spark, data_dir).raw_customers, "customer_name", text.title_case
    )


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw mobile number on order lines with its digits-only join key."""
    return _profile_cleaning_rule(
        ShopDataset(spark, data_dir).raw_lines, "mobile_number", text.digits_only
    )


def standardize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw region with its standardized value."""
    return _profile_cleaning_rule(
        ShopDataset(spark, data_dir).raw_customers, "region", cleaning.standard_region
    )


def safe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw amount with its parsed value, or null if parsing fails."""
    return _profile_cleaning_rule(
        ShopDataset(spark, data_dir).raw_lines, "total_amount", parsing.parse_decimal
    )


def safe_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw order timestamp with its parsed value, or null if parsing fails."""
    return _profile_cleaning_rule(
        ShopDataset(spark, data_dir).raw_lines,
        "order_date_time",
        parsing.parse_timestamp,
    )


# Column selection and row filtering


def drop_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ingestion metadata columns from the raw lines."""
    return columns.drop_metadata(ShopDataset(spark, data_dir).raw_lines)


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines that are missing an order ID, mobile number or timestamp."""
    return cleaning.drop_missing_keys(
        drop_metadata(spark, data_dir), cleaning.LINE_KEYS
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row position and source file of the first record for each customer ID."""
    customer_id = cleaning.standard_customer_fields()["customer_id"].alias(
        "customer_id"
    )
    records = ShopDataset(spark, data_dir).raw_customers.select(
        customer_id, "_row_order", "_source_file"
    )
    return cleaning.keep_first(records, "customer_id", ["_row_order"])


def filter_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep typed lines with a positive amount and count and a valid time, ignoring other rules."""
    return cleaning.keep_valid_lines(_typed_lines(spark, data_dir))


def filter_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep typed lines with a timestamp at or before the run time, ignoring other rules."""
    return cleaning.drop_future_lines(_typed_lines(spark, data_dir), RUN_TIME)


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines in the top-spender window: the 30 days ending at the latest order."""
    return kpis.recent_lines(ShopDataset(spark, data_dir).lines)


# Derived columns


def name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by name length and word count; notes pasted into names show as outliers."""
    features = enrichment.customer_features()
    return _count_by_features(
        ShopDataset(spark, data_dir).customers, features, "name_length", "word_count"
    )


def region_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per region group."""
    return _count_by_features(
        ShopDataset(spark, data_dir).customers,
        enrichment.customer_features(),
        "region_group",
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per hour, including all date parts of that hour."""
    return _count_by_features(
        ShopDataset(spark, data_dir).lines, enrichment.calendar_features()
    )


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per reporting month."""
    month = dates.utc_month(F.col("order_date_time"))
    return _count_by_features(ShopDataset(spark, data_dir).lines, {"month": month})


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum unit price per product."""
    price = enrichment.line_features()["avg_item_price"]
    lines_by_sku = ShopDataset(spark, data_dir).lines.groupBy("sku_id")
    return lines_by_sku.agg(
        F.min(price).alias("lowest_price"), F.max(price).alias("highest_price")
    )


def order_size_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per order size bucket."""
    return _count_by_features(
        ShopDataset(spark, data_dir).lines,
        enrichment.line_features(),
        "order_size_category",
    )


def time_of_day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per time-of-day bucket."""
    return _count_by_features(
        ShopDataset(spark, data_dir).lines, enrichment.line_features(), "time_of_day"
    )


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by ingestion lag, in whole days since the order time."""
    lines = ShopDataset(spark, data_dir).lines_with_load_time
    lag_days = dates.elapsed_days(
        F.col("order_date_time"), F.col("_ingestion_timestamp")
    )
    return _count_by_features(lines, {"days_until_loaded": lag_days})


def enrichment_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the silver enrichment timestamp and rule version to the cleaned customers."""
    return enrichment.add_enrichment_metadata(
        ShopDataset(spark, data_dir).customers, RUN_TIME
    )


# Joining lines to customers


def join_order_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned line to the name and region of every customer with its mobile number."""
    shop = ShopDataset(spark, data_dir)
    return enrichment.add_customer_context(
        shop.lines, shop.customers, shop.busy_numbers
    )


def join_label_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per mobile number and join the customer details used by the KPIs."""
    shop = ShopDataset(spark, data_dir)
    line_counts = shop.lines.groupBy("mobile_number").agg(
        F.count("*").alias("line_count")
    )
    return kpis.join_customer_details(line_counts, shop.customers)


def join_region_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned lines by customer region, including lines with no matching region."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        totals.silver_totals(shop.lines, shop.customers, "region")
    )


def join_inner_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver lines and spend that the SQL KPIs attribute to each customer record."""
    return cast_decimals_to_double(
        sql_kpis.run_sql(
            ShopDataset(spark, data_dir).silver, sql_kpis.CUSTOMER_SALES_SQL
        )
    )


# Individual data quality checks, run on raw rows before cleaning removes the violations


def _check_customers(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    checks = [check for check in quality.customer_checks() if check.name in names]
    return quality.run_checks(ShopDataset(spark, data_dir).raw_customers, checks)


def _check_lines(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    checks = [check for check in quality.order_checks(RUN_TIME) if check.name in names]
    return quality.run_checks(_typed_lines(spark, data_dir), checks)


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in all raw customer fields and in the required raw line fields."""
    check_names = [f"{name}_completeness" for name in (*CUSTOMER_FIELDS, *ORDER_FIELDS)]
    return union_all(
        check_fn(spark, data_dir, *check_names).select(
            F.lit(dataset).alias("dataset"), "*"
        )
        for dataset, check_fn in (
            ("customers", _check_customers),
            ("orders", _check_lines),
        )
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw customers for duplicate IDs."""
    return _check_customers(spark, data_dir, "customer_id_uniqueness")


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw customers for mobile numbers that are not ten digits."""
    return _check_customers(spark, data_dir, "mobile_format")


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw customers for unrecognized regions."""
    return _check_customers(spark, data_dir, "region_validation")


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw lines for zero or negative amounts and counts."""
    return _check_lines(spark, data_dir, "positive_amounts", "positive_counts")


def check_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw lines for timestamps after the run time."""
    return _check_lines(spark, data_dir, "date_validation")


def check_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw lines for out-of-range unit prices."""
    return _check_lines(spark, data_dir, "price_consistency")


# Individual seasonal aggregations and rankings


def _seasonal_totals(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        trends.seasonal_totals(shop.lines, shop.customers, dimension)
    )


def seasonal_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue by month of year."""
    return _seasonal_totals(spark, data_dir, "month")


def seasonal_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue by day of week."""
    return _seasonal_totals(spark, data_dir, "day_of_week")


def seasonal_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue by hour of day."""
    return _seasonal_totals(spark, data_dir, "hour_of_day")


def sort_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers in the top-spender window, not just the top ten; `position` is 1-based."""
    lines, customers = ShopDataset(spark, data_dir).stored_sales()
    spend = kpis.spend_per_mobile(kpis.recent_lines(lines), customers)
    return cast_decimals_to_double(
        kpis.add_spend_rank(kpis.join_customer_details(spend, customers))
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten mobile numbers by recent spend, before shared ones fan out in the join."""
    lines, customers = ShopDataset(spark, data_dir).stored_sales()
    return cast_decimals_to_double(
        kpis.top_mobiles_by_spend(kpis.recent_lines(lines), customers)
    )


def head_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the top-spender list, as shown on the dashboard."""
    top_spenders = kpis.top_customers(*ShopDataset(spark, data_dir).stored_sales())
    return cast_decimals_to_double(dashboard.limit_top_spenders(top_spenders))
