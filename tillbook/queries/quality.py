"""Data quality checks, profiling and revenue audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import audits, cleaning, profiling, quality
from tillbook.queries.shop import RUN_TIME, ShopDataset
from tillbook.scaling.joins import union_all


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven customer quality checks on the cleaned customers."""
    return quality.run_checks(
        ShopDataset(spark, data_dir).customers, quality.customer_checks()
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight order quality checks on the cleaned order lines."""
    return quality.run_checks(
        ShopDataset(spark, data_dir).lines, quality.order_checks(RUN_TIME)
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of passed checks and the overall status for each cleaned dataset."""
    shop = ShopDataset(spark, data_dir)
    return quality.summarize_checks(
        quality.check_datasets(shop.customers, shop.lines, RUN_TIME)
    )


def raw_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all fifteen checks on the raw rows to surface issues that cleaning would hide."""
    shop = ShopDataset(spark, data_dir)
    lines = cleaning.typed_lines(shop.raw_lines)
    return quality.check_datasets(shop.raw_customers, lines, RUN_TIME)


def validation_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all checks before and after cleaning, with issue descriptions and dataset status."""
    shop = ShopDataset(spark, data_dir)
    checks_by_stage = {
        "raw": raw_quality_checks(spark, data_dir),
        "cleaned": quality.check_datasets(shop.customers, shop.lines, RUN_TIME),
    }
    return union_all(
        quality.describe_issues(checks).select(F.lit(stage).alias("stage"), "*")
        for stage, checks in checks_by_stage.items()
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, whitespace padding, distinct values and mode."""
    shop = ShopDataset(spark, data_dir)
    return union_all(
        profiling.profile_columns(raw).select(F.lit(dataset).alias("dataset"), "*")
        for dataset, raw in (
            ("customers", shop.raw_customers),
            ("orders", shop.raw_lines),
        )
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported monthly revenue with revenue counted once per order."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(audits.revenue_bridge(shop.lines, shop.customers))


def shared_mobile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mobile numbers shared by customers, with the lines and revenue added by join fan-out."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        audits.shared_mobile_audit(shop.lines, shop.customers)
    )


def unmatched_mobiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order mobile numbers with no matching customer, with their revenue and likely owner."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        audits.find_unmatched_mobiles(shop.lines, shop.customers)
    )


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much late-arriving lines changed each month's revenue after month-end close."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        audits.late_arrival_restatement(shop.lines_with_load_time, shop.customers)
    )
