"""Estimate unit prices from order totals, since the feed has no line-level prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.ridge import fit_ridge
from tillbook.operators.orders import order_headers
from tillbook.schema import ORDER_FIELDS
from tillbook.storage.scratch import materialize

PRICE_PENALTY = 0.01
# Orders with more lines than this, such as catch-all IDs, are skewed and are spread across tasks.
TASK_ORDER_LINES = 100_000


def aggregate_order_items(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Deduplicate order lines and sum the `units` per order and product.

    Repartitioning by order lets both steps share one shuffle. Orders too large for a single task
    are identified by `line_count` in the materialized `headers` and aggregated separately.
    """

    def sum_units(df: DataFrame) -> DataFrame:
        deduplicated = df.select(*ORDER_FIELDS).distinct()
        return deduplicated.groupBy("order_id", "sku_id").agg(
            F.sum("sku_count").alias("units")
        )

    keyed_lines = lines.filter((F.col("order_id") != "") & (F.col("sku_id") != ""))
    skewed_orders = F.broadcast(
        headers.filter(F.col("line_count") > TASK_ORDER_LINES).select("order_id")
    )
    # Fix the partition count: order lines compress so well that AQE would coalesce too aggressively.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    non_skewed_lines = keyed_lines.join(
        skewed_orders, "order_id", "left_anti"
    ).repartition(num_partitions, "order_id")
    return sum_units(non_skewed_lines).union(
        sum_units(keyed_lines.join(skewed_orders, "order_id", "left_semi"))
    )


def price_estimates(lines: DataFrame, penalty: float = PRICE_PENALTY) -> DataFrame:
    """Return each product's order count, total units and estimated `unit_price` from cleaned lines."""
    headers = order_headers(lines).select("order_id", "order_amount", "line_count")
    headers = materialize(headers, "orders")
    return fit_prices(
        materialize(aggregate_order_items(lines, headers), "contents"), headers, penalty
    )


def fit_prices(
    order_items: DataFrame, headers: DataFrame, penalty: float = PRICE_PENALTY
) -> DataFrame:
    """Fit unit prices so that the sum of units times price approximates each order's amount.

    Uses ridge regression with one sparse example per order. `order_items` should be materialized.
    """
    features = order_items.select("order_id", "sku_id", F.col("units").cast("double"))
    amounts = headers.select("order_id", F.col("order_amount").cast("double"))
    prices = fit_ridge(
        features.toDF("example", "feature", "value"),
        amounts.toDF("example", "label"),
        penalty,
    )
    totals = order_items.groupBy("sku_id").agg(
        F.count("*").alias("order_count"), F.sum("units").alias("total_units")
    )
    return totals.join(prices.toDF("sku_id", "unit_price"), "sku_id")
