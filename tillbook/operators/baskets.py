"""Market basket analysis. A basket is the set of distinct products in one order.

A basket of n products yields O(n^2) pairs, so one catch-all order id could dominate the workload.
However, an itemset that occurs in at least m baskets still occurs after any m - 1 are removed.
The widest baskets are therefore excluded from candidate generation and only checked afterwards
for whether they contain each candidate. The counts remain exact.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import coalesce_zero, safe_divide
from tillbook.scaling.joins import skew_join, union_all
from tillbook.storage.scratch import checkpoint, materialize

WIDE_BASKET_THRESHOLD = 128
MAX_WIDE_BASKETS = 1000

# Takes basket items and a minimum `order_count`; returns the frequent itemsets as sorted `skus`.
_ItemsetSearch = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class _Baskets:
    """Distinct (order_id, sku_id) items, the basket count, and the `size` of each wide basket."""

    items: DataFrame
    count: int
    wide: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, wide_basket: int) -> Self:
        valid_lines = lines.filter((F.col("order_id") != "") & (F.col("sku_id") != ""))
        items = materialize(
            valid_lines.select("order_id", "sku_id").distinct(), "baskets"
        )
        # Baskets that are not wide are aggregated into a single row with a null id.
        wide_id = F.when(F.col("count") > wide_basket, F.col("order_id")).alias(
            "order_id"
        )
        grouped = items.groupBy("order_id").count().groupBy(wide_id)
        sizes = grouped.agg(F.max("count").alias("size"), F.count("*").alias("baskets"))
        sizes = materialize(sizes, "basket_sizes")
        count = sizes.agg(coalesce_zero(F.sum("baskets"))).first()[0]
        return cls(items, count, sizes.dropna(subset=["order_id"]).drop("baskets"))

    def products_in(self, min_orders: int) -> DataFrame:
        """Return the products in at least `min_orders` baskets, with the count as `orders`."""
        products = self.items.groupBy("sku_id").agg(F.count("*").alias("orders"))
        return materialize(products.filter(F.col("orders") >= min_orders), "products")

    def frequent_sets(
        self, products: DataFrame, search: _ItemsetSearch, min_orders: int, spare: int
    ) -> DataFrame:
        """Find the frequent itemsets of `products`.

        Up to `spare` wide baskets are excluded from candidate generation and counted afterwards.
        `spare` must be less than `min_orders`.
        """
        items = skew_join(self.items, products.select("sku_id"), "sku_id")
        widest = self.wide.orderBy(F.desc("size"), "order_id").take(
            min(spare, MAX_WIDE_BASKETS)
        )
        if not widest:
            return search(items, min_orders)
        is_excluded = F.col("order_id").isin([row.order_id for row in widest])
        candidates = checkpoint(
            search(items.filter(~is_excluded), min_orders - len(widest))
        )
        candidate_items = candidates.select("skus", F.explode("skus").alias("sku_id"))
        wide_basket_matches = (
            skew_join(candidate_items, items.filter(is_excluded), "sku_id")
            .groupBy("skus", "order_id")
            .count()
            .filter(F.col("count") == F.size("skus"))
            .select("skus", F.lit(1).alias("order_count"))
        )
        return (
            candidates.unionByName(wide_basket_matches)
            .groupBy("skus")
            .agg(F.sum("order_count").alias("order_count"))
            .filter(F.col("order_count") >= min_orders)
        )


def _frequent_pairs(
    items: DataFrame, min_orders: int, wide: DataFrame, tile_size: int
) -> DataFrame:
    """Find frequent pairs, splitting wide baskets into tiles and joining each tile pair separately."""
    tile_count = F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))
    tiles = (
        skew_join(items, wide, "order_id", "left")
        .withColumns(
            {"tiles": tile_count, "tile": F.pmod(F.xxhash64("sku_id"), tile_count)}
        )
        .groupBy("order_id", "tiles", "tile")
        .agg(F.collect_list("sku_id").alias("members"))
    )
    other_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("partner")
    tile_pairs = tiles.filter(F.col("tiles") > 1).select(
        "order_id", "tile", other_tile, "members"
    )
    left_tiles = tile_pairs.filter(F.col("tile") < F.col("partner")).toDF(
        "order_id", "i", "j", "left"
    )
    right_tiles = tile_pairs.filter(F.col("tile") > F.col("partner")).toDF(
        "order_id", "j", "i", "right"
    )
    cross_tile_pairs = (
        left_tiles.join(right_tiles.hint("merge"), ["order_id", "i", "j"])
        .select(F.explode("left").alias("a"), "right")
        .select("a", F.explode("right").alias("b"))
    )
    same_tile_pairs = (
        tiles.select(F.explode("members").alias("a"), "members")
        .select("a", F.explode("members").alias("b"))
        .filter(F.col("a") < F.col("b"))
    )
    return (
        same_tile_pairs.unionByName(cross_tile_pairs)
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count("*").alias("order_count"))
        .filter(F.col("order_count") >= min_orders)
        .select(F.array("a", "b").alias("skus"), "order_count")
    )


def pair_affinity(
    lines: DataFrame, min_orders: int = 5, wide_basket: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with confidence and lift."""
    baskets = _Baskets.of(lines, wide_basket)
    products = baskets.products_in(min_orders)
    search = partial(_frequent_pairs, wide=baskets.wide, tile_size=wide_basket)
    pairs = (
        baskets.frequent_sets(products, search, min_orders, spare=min_orders - 1)
        .withColumns({"sku_a": F.col("skus")[0], "sku_b": F.col("skus")[1]})
        .transform(skew_join, products.toDF("sku_a", "orders_a"), "sku_a")
        .transform(skew_join, products.toDF("sku_b", "orders_b"), "sku_b")
    )
    pair_count = F.col("order_count")
    confidence_a_to_b = safe_divide(pair_count, F.col("orders_a"))
    return pairs.select(
        "sku_a",
        "sku_b",
        pair_count.alias("orders_together"),
        "orders_a",
        "orders_b",
        confidence_a_to_b.alias("confidence_a_to_b"),
        safe_divide(pair_count, F.col("orders_b")).alias("confidence_b_to_a"),
        safe_divide(confidence_a_to_b * baskets.count, F.col("orders_b")).alias("lift"),
    )


def frequent_bundles(
    lines: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 1000),
    wide_basket: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return itemsets of two or more products that meet both `min_orders` and `min_support`.

    Infrequent products are pruned before baskets are collected into arrays. At most (mean basket
    size) / `min_support` products remain, which bounds basket size regardless of data volume.
    """
    baskets = _Baskets.of(lines, wide_basket)
    min_count = max(min_orders, math.ceil(min_support * baskets.count))
    bundles = baskets.frequent_sets(
        baskets.products_in(min_count),
        _mine_frequent_itemsets,
        min_count,
        min_count // 2,
    )
    return bundles.select(
        "skus",
        F.size("skus").alias("bundle_size"),
        "order_count",
        safe_divide(F.col("order_count"), F.lit(baskets.count)).alias("support"),
    )


def _mine_frequent_itemsets(items: DataFrame, min_orders: int) -> DataFrame:
    """Mine frequent itemsets of two or more products, level by level.

    A *path* counts the baskets that contain the sorted prefix `skus` and whose remaining candidate
    extensions are exactly `tail`. Paths are DataFrame rows, so those of a product that appears in
    every basket are distributed across all tasks, and only their partial counts are merged.
    """
    baskets = items.groupBy("order_id").agg(
        F.sort_array(F.collect_list("sku_id")).alias("tail")
    )
    paths = baskets.withColumns(
        {"skus": F.array().cast("array<string>"), "order_count": F.lit(1)}
    )
    itemsets_by_level = []
    while True:
        paths = materialize(_extend_prefixes(paths), "bundle_paths")
        counts = (
            paths.withColumn("next", F.explode("tail"))
            .groupBy("skus", "next")
            .agg(F.sum("order_count").alias("order_count"))
        )
        frequent = materialize(
            counts.filter(F.col("order_count") >= min_orders), "bundles"
        )
        itemsets_by_level.append(frequent.select(_append_next_sku(), "order_count"))
        extensions = frequent.groupBy("skus").agg(
            F.collect_list("next").alias("followers")
        )
        extensions = extensions.filter(F.size("followers") > 1)
        if extensions.isEmpty():
            return union_all(itemsets_by_level)
        pruned_tail = F.sort_array(F.array_intersect("followers", "tail"))
        paths = skew_join(paths, extensions, "skus").withColumn("tail", pruned_tail)


def _extend_prefixes(paths: DataFrame) -> DataFrame:
    """Extend the `skus` prefix with each product in `tail`, and merge identical paths."""
    remaining_tail = F.slice("tail", F.col("place") + 2, F.size("tail")).alias("tail")
    return (
        paths.select(
            "skus", "tail", "order_count", F.posexplode("tail").alias("place", "next")
        )
        .filter(F.col("place") < F.size("tail") - 1)
        .groupBy(_append_next_sku(), remaining_tail)
        .agg(F.sum("order_count").alias("order_count"))
    )


def _append_next_sku() -> Column:
    return F.array_append("skus", F.col("next")).alias("skus")
