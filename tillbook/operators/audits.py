"""Revenue reconciliation audits. The `lines` and `customers` inputs must already be cleaned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_date, utc_month
from tillbook.functions.numbers import coalesce_zero
from tillbook.functions.text import local_number
from tillbook.operators.orders import order_headers
from tillbook.operators.totals import scale_by_customer_count
from tillbook.scaling.joins import skew_join, without_match
from tillbook.schema import ORDER_FIELDS
from tillbook.storage.scratch import checkpoint

DAYS_TO_CLOSE = 1


def revenue_bridge(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile revenue counted once per order with reported revenue, by month.

    `order_revenue` grows to `distinct_line_revenue` because the amount repeats on each line, to
    `line_revenue` through duplicate lines, and to `reported_revenue` through join fan-out on shared
    mobile numbers. `unmatched_revenue` is what the regional KPI excludes, and `sql_joined_revenue`
    is what its SQL version reports after joining the customers a second time.
    """
    month = utc_month(F.col("order_date_time")).alias("month")
    customer_counts = customers.groupBy("mobile_number").agg(
        F.count("*").alias("owners")
    )
    revenue = F.col("line_revenue")
    customer_count = F.col("owners")
    by_line = (
        lines.groupBy(*ORDER_FIELDS)
        .agg(F.count("*").alias("times_sent"))
        .groupBy(month, "mobile_number")
        .agg(
            F.sum("total_amount").alias("distinct_line_revenue"),
            F.sum(F.col("total_amount") * F.col("times_sent")).alias("line_revenue"),
        )
        .join(customer_counts, "mobile_number", "left")
        .select(
            "month",
            "distinct_line_revenue",
            "line_revenue",
            (revenue * F.coalesce(customer_count, F.lit(1))).alias("reported_revenue"),
            F.when(customer_count.isNull(), revenue).alias("unmatched_revenue"),
            (revenue * customer_count * customer_count).alias("sql_joined_revenue"),
        )
    )
    by_order = order_headers(lines).select(
        month, F.col("order_amount").alias("order_revenue")
    )
    combined = by_order.unionByName(by_line, allowMissingColumns=True)
    return combined.groupBy("month").agg(
        *(coalesce_zero(F.sum(c)).alias(c) for c in combined.columns[1:])
    )


def shared_mobile_audit(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return shared mobile numbers and the lines and revenue their join fan-out adds to silver."""
    shared_mobiles = (
        customers.groupBy("mobile_number")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_distinct("region").alias("region_count"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .filter(F.col("customer_count") > 1)
    )
    sales = lines.groupBy("mobile_number").agg(
        F.count("*").alias("lines"), F.sum("total_amount").alias("revenue")
    )
    extra_copies = F.col("customer_count") - 1
    return shared_mobiles.join(sales, "mobile_number", "left").select(
        *shared_mobiles.columns,
        coalesce_zero("lines").alias("line_count"),
        (coalesce_zero("lines") * extra_copies).alias("extra_lines"),
        (coalesce_zero("revenue") * extra_copies).alias("extra_revenue"),
    )


def find_unmatched_mobiles(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order mobile numbers that match no customer, with sales totals and a suggested match.

    Candidates are customers whose number ends in the same ten digits. A match is suggested only
    when there is exactly one candidate.
    """
    match_key = local_number(F.col("mobile_number")).alias("local_number")
    unique_match_id = F.when(F.count("*") == 1, F.min("customer_id"))
    candidates = (
        customers.groupBy(match_key)
        .agg(
            F.count("*").alias("candidate_count"),
            unique_match_id.alias("suggested_customer_id"),
        )
        .filter(F.col("local_number").isNotNull())
    )
    unmatched = (
        lines.groupBy("mobile_number")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("number_of_orders"),
            F.sum("total_amount").alias("revenue"),
            F.max("order_date_time").alias("last_order"),
        )
        .transform(without_match, customers, "mobile_number")
        .select("*", match_key)
    )
    suggestions = skew_join(unmatched, candidates, "local_number", "left")
    return suggestions.drop("local_number").fillna(0, ["candidate_count"])


def late_arrival_restatement(
    lines: DataFrame, customers: DataFrame, days_to_close: int = DAYS_TO_CLOSE
) -> DataFrame:
    """Compare each month's revenue at close with its final revenue after late-arriving data.

    `lines` must include the `_ingestion_timestamp` column.
    """
    order_time = F.col("order_date_time")
    ingested_at = F.col("_ingestion_timestamp")
    is_late = utc_date(ingested_at) > F.date_add(
        F.last_day(utc_date(order_time)), days_to_close
    )
    measures = {
        "line_count": F.count("*"),
        "late_lines": F.count_if(is_late),
        "revenue_at_close": coalesce_zero(
            F.sum(F.when(~is_late, F.col("total_amount")))
        ),
        "final_revenue": F.sum("total_amount"),
    }
    by_mobile = lines.groupBy(
        "mobile_number", utc_month(order_time).alias("month")
    ).agg(
        *(measure.alias(name) for name, measure in measures.items()),
        F.max(ingested_at).alias("last_loaded_at"),
    )
    by_month = scale_by_customer_count(by_mobile, customers, list(measures)).groupBy(
        "month"
    )
    return by_month.agg(
        *(F.sum(name).alias(name) for name in measures),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def find_duplicate_files(delivered_files: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier file under another name and so load twice.

    Only each file's hash is shuffled, never its content.
    """
    digest = F.sha2("file_text", 256).alias("digest")
    files = delivered_files.filter(F.col("file_text") != "").select(
        "file_name", "delivered_at", digest
    )
    files = checkpoint(files)
    earliest = F.min(F.struct("delivered_at", "file_name"))
    originals = files.groupBy("digest").agg(
        earliest["file_name"].alias("original_name"),
        earliest["delivered_at"].alias("first_delivered"),
    )
    joined = skew_join(files, originals, "digest").drop("digest")
    return joined.filter(F.col("file_name") != F.col("original_name"))
