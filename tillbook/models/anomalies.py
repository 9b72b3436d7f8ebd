"""Order anomaly detection based on expected basket value and buyer history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import coalesce_zero
from tillbook.models.prices import fit_prices, aggregate_order_items
from tillbook.operators.orders import ORDER_COLUMNS, order_headers
from tillbook.operators.quality import MIN_UNIT_PRICE
from tillbook.operators.totals import UNMATCHED
from tillbook.scaling.joins import skew_join, without_match
from tillbook.storage.scratch import materialize

# Prior strength: at this many orders, a buyer's mean has the same weight as the regional mean.
PRIOR_ORDER_COUNT = 3
# Fraction of the median order amount added to both sides of the price ratio. Estimated prices have
# similar absolute errors for cheap and expensive products, which would otherwise flag cheap baskets.
PRICE_SMOOTHING = 0.25
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the scale, so deviations under 5% are never flagged even when other orders barely vary.
_MIN_SCALE = 0.05
# Maps each buyer behavior metric to the column it is the logarithm of.
_BEHAVIOR_COLUMNS = {"spend": "order_amount", "units": "basket_units"}


def order_anomaly_scores(
    validated_lines: DataFrame, customers: DataFrame, threshold: float = 5
) -> DataFrame:
    """Return one row per order in the output of `cleaning.validate_lines`, with three z-scores.

    `price_z` compares the amount with the basket's value at estimated prices. `spend_z` and
    `units_z` compare the amount and unit count with the buyer's other orders. Each is a log ratio in
    robust standard deviations. `price_z` and `units_z` are null if any line of the order was
    rejected or has no SKU. `score` is the Euclidean norm of the z-scores. When it exceeds
    `threshold`, `reason` names the one with the largest magnitude.
    """
    orders = _orders_with_baskets(validated_lines)
    smoothing = orders.agg(
        F.percentile_approx("order_amount", 0.5, 1000) * PRICE_SMOOTHING
    ).scalar()
    deviations = {
        "price": F.log(
            (F.col("order_amount") + smoothing) / (F.col("expected_amount") + smoothing)
        ),
        **{name: F.col(name) - _leave_one_out_mean(name) for name in _BEHAVIOR_COLUMNS},
    }
    deviations_df = materialize(
        skew_join(
            orders, _aggregate_buyer_stats(orders, customers), "mobile_number"
        ).select(
            *ORDER_COLUMNS,
            "expected_amount",
            F.exp(_leave_one_out_mean("spend")).alias("usual_amount"),
            *(deviation.alias(name) for name, deviation in deviations.items()),
        ),
        "deviations",
    )
    z_scores = _robust_z_scores(deviations_df, list(deviations))
    score = F.sqrt(sum(coalesce_zero(z) ** 2 for z in z_scores.values()))
    top_reason = F.greatest(
        *(F.struct(F.abs(z), F.lit(name)) for name, z in z_scores.items())
    )["col2"]
    return deviations_df.select(
        *(name for name in deviations_df.columns if name not in z_scores),
        *(z.alias(f"{name}_z") for name, z in z_scores.items()),
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
        F.when(score > threshold, top_reason).alias("reason"),
    )


def _orders_with_baskets(validated_lines: DataFrame) -> DataFrame:
    """Return orders with their behavior metrics and, for complete baskets, the expected amount."""
    is_valid = F.col("reason").isNull()
    valid_lines = validated_lines.filter(is_valid)
    unusable_lines = validated_lines.filter(
        ~is_valid | (F.coalesce("sku_id", F.lit("")) == "")
    )
    headers_with_counts = materialize(
        order_headers(valid_lines).select(*ORDER_COLUMNS, "line_count"), "orders"
    )
    complete_baskets = without_match(
        aggregate_order_items(valid_lines, headers_with_counts),
        unusable_lines,
        "order_id",
    )
    order_items = materialize(complete_baskets, "contents")
    headers = headers_with_counts.drop("line_count")
    orders = headers.join(
        _estimate_basket_values(order_items, headers), "order_id", "left"
    )
    log_metrics = {name: F.log(column) for name, column in _BEHAVIOR_COLUMNS.items()}
    return materialize(orders, "baskets").withColumns(log_metrics)


def _estimate_basket_values(order_items: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each order's total units and expected amount at the estimated prices."""
    prices = materialize(
        fit_prices(order_items, headers).select("sku_id", "unit_price"), "prices"
    )
    price = F.greatest("unit_price", F.lit(float(MIN_UNIT_PRICE)))
    return (
        skew_join(order_items, prices, "sku_id")
        .groupBy("order_id")
        .agg(
            F.sum("units").alias("basket_units"),
            F.sum(F.col("units") * price).alias("expected_amount"),
        )
    )


def _aggregate_buyer_stats(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each metric's sum and count per buyer, plus the regional average of buyer means."""
    regions = customers.groupBy("mobile_number").agg(F.min("region").alias("region"))
    buyers = materialize(
        orders.groupBy("mobile_number")
        .agg(
            *(F.sum(name).alias(f"{name}_sum") for name in _BEHAVIOR_COLUMNS),
            *(F.count(name).alias(f"{name}_count") for name in _BEHAVIOR_COLUMNS),
        )
        .join(regions, "mobile_number", "left")
        .fillna(UNMATCHED, ["region"]),
        "habits",
    )
    regional_means = (
        F.avg(F.try_divide(f"{n}_sum", f"{n}_count")).alias(f"{n}_regional")
        for n in _BEHAVIOR_COLUMNS
    )
    # Safe to broadcast: one row for each of the five regions, plus one for unmatched mobile numbers.
    return buyers.join(
        F.broadcast(buyers.groupBy("region").agg(*regional_means)), "region"
    )


def _leave_one_out_mean(metric: str) -> Column:
    """Return the mean over the buyer's other orders, shrunk towards the regional mean."""
    smoothed_sum = (
        F.col(f"{metric}_sum")
        - F.col(metric)
        + F.col(f"{metric}_regional") * PRIOR_ORDER_COUNT
    )
    return smoothed_sum / (F.col(f"{metric}_count") - 1 + PRIOR_ORDER_COUNT)


def _robust_z_scores(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Standardize columns by their median and interquartile range, which are robust to outliers."""
    quartile_aggs = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in columns
    )
    quartiles = df.agg(*quartile_aggs).first()
    scores = {}
    for name, column_quartiles in zip(columns, quartiles):
        q1, median, q3 = column_quartiles or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, _MIN_SCALE)
        scores[name] = (F.col(name) - median) / scale
    return scores
