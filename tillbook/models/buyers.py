"""Predict buyer behavior after a cutoff. `orders` is the output of `orders.get_orders_with_buyer`.

Both models train on a historical window, stored in the `rehearsal` column. Features are computed
as of one forecast horizon before the cutoff, and labels cover the period from then to the cutoff.
Orders after the cutoff are only reported alongside the predictions, for evaluation.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import MICROS_PER_DAY, elapsed_days, timestamp_literal
from tillbook.functions.numbers import coalesce_zero
from tillbook.storage.scratch import checkpoint

HALF_LIFE_DAYS = 180
# Prior strength: at this many orders, a buyer's mean amount has the same weight as the global mean.
PRIOR_ORDER_COUNT = 10


def repeat_purchase_scores(
    orders: DataFrame, cutoff: datetime, end: datetime
) -> DataFrame:
    """Predict each existing buyer's reorder probability in [cutoff, end) by logistic regression."""
    buyers = _buyers(orders, cutoff, end)
    reordered = (F.col("rehearsal.later_orders") > 0).cast("double")
    return _fit_and_predict(buyers, reordered, "binomial").select(
        "mobile_number",
        F.col("now.orders").alias("prior_orders"),
        F.col("now.days_since_last").alias("days_since_last"),
        (F.col("now.later_orders") > 0).alias("reordered"),
        F.col("prediction").alias("score"),
    )


def value_forecast(
    orders: DataFrame, recent_start: datetime, cutoff: datetime, end: datetime
) -> DataFrame:
    """Forecast each existing buyer's spend in [cutoff, end).

    Poisson regression predicts the order count, which is multiplied by the buyer's mean order
    amount. That mean is shrunk towards the global mean, more strongly for buyers with few orders.
    """
    recent_spend = F.sum(
        F.when(_is_placed_between(recent_start, cutoff), F.col("order_amount"))
    )
    buyers = _buyers(
        orders, cutoff, end, coalesce_zero(recent_spend).alias("recent_spend")
    )
    spend = F.col("now.spend").cast("double")
    order_count = F.col("now.orders")
    global_mean = buyers.agg(F.sum(spend) / F.sum(order_count)).scalar()
    smoothed_amount = (spend + global_mean * PRIOR_ORDER_COUNT) / (
        order_count + PRIOR_ORDER_COUNT
    )
    return _fit_and_predict(
        buyers, F.col("rehearsal.later_orders").cast("double"), "poisson"
    ).select(
        "mobile_number",
        F.col("now.spend").alias("past_spend"),
        "recent_spend",
        F.col("now.later_spend").alias("actual_spend"),
        (F.col("prediction") * smoothed_amount).alias("predicted_spend"),
    )


def _is_placed_between(start: datetime, end: datetime) -> Column:
    order_time = F.col("order_date_time")
    return (order_time >= timestamp_literal(start)) & (
        order_time < timestamp_literal(end)
    )


def _aggregate_order_history(cutoff: datetime, end: datetime) -> Column:
    """Build a struct of aggregates over a buyer's orders before `cutoff` and in [cutoff, end)."""
    order_time = F.col("order_date_time")
    amount = F.col("order_amount")
    before_cutoff = order_time < timestamp_literal(cutoff)
    in_horizon = _is_placed_between(cutoff, end)
    age_days = F.when(
        before_cutoff,
        (F.unix_micros(timestamp_literal(cutoff)) - F.unix_micros(order_time))
        / MICROS_PER_DAY,
    )
    return F.struct(
        F.count_if(before_cutoff).alias("orders"),
        F.sum(F.when(before_cutoff, amount)).alias("spend"),
        elapsed_days(
            F.max(F.when(before_cutoff, order_time)), timestamp_literal(cutoff)
        ).alias("days_since_last"),
        F.max(age_days).alias("days_since_first"),
        F.sum(F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias("faded_orders"),
        F.count_if(in_horizon).alias("later_orders"),
        coalesce_zero(F.sum(F.when(in_horizon, amount))).alias("later_spend"),
    )


def _buyers(
    orders: DataFrame, cutoff: datetime, end: datetime, *extra_aggs: Column
) -> DataFrame:
    """Compute each buyer's training (`rehearsal`) and scoring (`now`) snapshots in one pass."""
    snapshots = orders.groupBy("mobile_number").agg(
        _aggregate_order_history(cutoff - (end - cutoff), cutoff).alias("rehearsal"),
        _aggregate_order_history(cutoff, end).alias("now"),
        *extra_aggs,
    )
    return checkpoint(snapshots.filter(F.col("now.orders") > 0))


def _build_features(snapshot: Column) -> Column:
    return array_to_vector(
        F.array(
            F.log(snapshot["orders"]),
            F.log1p(snapshot["days_since_last"]),
            F.log1p(snapshot["days_since_first"]),
            F.log(snapshot["faded_orders"] + 0.1),
        )
    )


def _fit_and_predict(buyers: DataFrame, label: Column, family: str) -> DataFrame:
    """Fit a GLM on the training snapshot and add a `prediction` from the scoring snapshot."""
    train_df = buyers.filter(F.col("rehearsal.orders") > 0).select(
        _build_features(F.col("rehearsal")).alias("features"), label.alias("label")
    )
    num_examples, label_sum, label_variance = train_df.agg(
        F.count("*"), F.sum("label"), F.var_pop("label")
    ).first()
    if not label_variance:
        # Labels are constant or absent, so predict the smoothed mean for every buyer.
        return buyers.withColumn(
            "prediction", F.lit(((label_sum or 0) + 1) / (num_examples + 2))
        )
    # Regularize with the weight of one example, which stabilizes small fits but barely affects large ones.
    regression = GeneralizedLinearRegression(
        family=family, regParam=1 / num_examples, tol=1e-4
    )
    model = regression.fit(train_df)
    return model.transform(buyers.withColumn("features", _build_features(F.col("now"))))
