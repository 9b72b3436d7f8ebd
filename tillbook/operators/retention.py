"""Buyer retention metrics. `orders` is the output of `orders.get_orders_with_buyer`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import dates
from tillbook.functions.numbers import TOTAL_TYPE, coalesce_zero, safe_divide
from tillbook.scaling.joins import skew_join
from tillbook.scaling.ranks import rank_distinct_values
from tillbook.scaling.windows import (
    group_sum,
    previous_non_null,
    apply_window_functions,
    running_sum,
    slice_groups,
)
from tillbook.schema import CUSTOMER_FIELDS
from tillbook.storage.scratch import checkpoint

DORMANT_AFTER = timedelta(days=90)
SCORE_LEVELS = 5


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active buyers, retention and revenue by first-order cohort and month offset."""
    month = dates.month_number(dates.utc_date(F.col("order_date_time"))).alias("month")
    # A buyer has at most one row per calendar month here, so the window partitions are small.
    cohort_activity = (
        orders.groupBy("mobile_number", month)
        .agg(F.sum("order_amount").alias("spend"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("mobile_number")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_buyers"), F.sum("spend").alias("revenue"))
    )
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        dates.month_key(dates.month_start(F.col("cohort"))).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_buyers",
        safe_divide(F.col("active_buyers"), cohort_size).alias("retention"),
        "revenue",
    )


def rfm_scores(
    orders: DataFrame, run_time: datetime, levels: int = SCORE_LEVELS
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary (RFM) scores by percentile rank.

    If w of n buyers rank strictly lower, the score is 1 + floor(levels * w / n), so ties get
    equal scores. The few thresholds between score levels are derived from exact ranks.
    """
    last_order = F.max("order_date_time")
    buyers = checkpoint(
        orders.groupBy("mobile_number").agg(
            dates.elapsed_days(last_order, dates.timestamp_literal(run_time)).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            F.sum("order_amount").alias("monetary"),
        )
    )
    metrics = {
        "r_score": (-F.col("recency_days")).cast(TOTAL_TYPE),
        "f_score": F.col("frequency").cast(TOTAL_TYPE),
        "m_score": F.col("monetary").cast(TOTAL_TYPE),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    threshold_aggs = (
        F.min(F.when(F.col("below") * levels >= F.col("size") * level, F.col("merit")))
        for level in range(1, levels)
    )
    thresholds = rank_distinct_values(unpivoted, ["score"], "merit").groupBy("score")
    thresholds = dict(
        thresholds.agg(F.array_compact(F.array(*threshold_aggs))).collect()
    )
    return buyers.withColumns(
        {
            score: sum(
                ((metric >= F.lit(t)).cast("int") for t in thresholds.get(score, [])),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def reorder_intervals(orders: DataFrame) -> DataFrame:
    """Compute the first, mean, median and maximum days between orders for each repeat buyer.

    The data can be heavily skewed towards a walk-in counter's mobile number, so both the gaps and
    their median are computed over slices rather than in a single task per buyer.
    """
    buyer_keys, one = ["mobile_number"], F.lit(1)
    order_times = orders.select(
        *buyer_keys, "order_id", F.unix_micros("order_date_time").alias("time")
    )
    sequenced_orders = apply_window_functions(
        slice_groups(order_times, buyer_keys, ["time", "order_id"]),
        buyer_keys,
        previous=previous_non_null(F.col("time")),
        order_no=running_sum(one),
    )
    gaps = sequenced_orders.filter(F.col("order_no") > 1).select(
        *buyer_keys, "order_no", (F.col("time") - F.col("previous")).alias("gap")
    )
    ranked_gaps = apply_window_functions(
        slice_groups(gaps, buyer_keys, ["gap", "order_no"]),
        buyer_keys,
        rank=running_sum(one),
        gaps=group_sum(one),
    )
    gap = F.col("gap")
    is_median_row = (F.col("rank") * 2 - F.col("gaps")).between(0, 2)
    gap_aggs = {
        "first_gap_days": F.max(F.when(F.col("order_no") == 2, gap)),
        "mean_gap_days": F.sum(gap) / F.count("*"),
        "median_gap_days": F.avg(F.when(is_median_row, gap)),
        "max_gap_days": F.max(gap),
    }
    return ranked_gaps.groupBy(*buyer_keys).agg(
        (F.count("*") + 1).alias("order_count"),
        *(
            (micros / dates.MICROS_PER_DAY).alias(name)
            for name, micros in gap_aggs.items()
        ),
    )


def dormant_customers(
    lines: DataFrame,
    customers: DataFrame,
    run_time: datetime,
    max_inactivity: timedelta = DORMANT_AFTER,
) -> DataFrame:
    """Return customers whose mobile number has no orders, or none within `max_inactivity`."""
    activity = lines.groupBy("mobile_number").agg(
        F.max("order_date_time").alias("last_order"),
        F.count_distinct("order_id").alias("number_of_orders"),
    )
    cutoff_time = dates.as_utc(run_time) - max_inactivity
    never_ordered = F.col("last_order").isNull()
    return (
        skew_join(customers, activity, "mobile_number", "left")
        .filter(
            never_ordered | (F.col("last_order") < dates.timestamp_literal(cutoff_time))
        )
        .select(
            *CUSTOMER_FIELDS,
            F.when(never_ordered, "never_ordered").otherwise("lapsed").alias("status"),
            "last_order",
            coalesce_zero("number_of_orders").alias("number_of_orders"),
        )
    )
