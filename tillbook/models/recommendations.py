"""Recommend products that a buyer has not purchased yet.

Buyers are assigned to clusters (the `taste` column), each with its own product distribution (a
mixture of multinomials, fitted by classification EM). Each buyer is recommended their cluster's
most popular products that they have not purchased. There are no pairwise comparisons of products
or buyers, so the cost is linear in the number of purchases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.scaling.joins import skew_join
from tillbook.scaling.windows import apply_window_functions, running_sum, slice_groups
from tillbook.storage.scratch import materialize

NUM_CLUSTERS = 24
NUM_ITERATIONS = 4
# Pseudo-count added to each cluster, distributed by global popularity, to stabilize small clusters.
PRIOR_PURCHASES = 100


def recommend_products(
    lines: DataFrame,
    top_n: int = 5,
    num_clusters: int = NUM_CLUSTERS,
    num_iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Return up to `top_n` unpurchased products per buyer in the cleaned lines, ranked best first."""
    keyed_lines = lines.filter((F.col("mobile_number") != "") & (F.col("sku_id") != ""))
    purchases = keyed_lines.select("mobile_number", "sku_id").distinct()
    # Co-locate each buyer's purchases so every iteration can partially aggregate before the shuffle.
    purchases = materialize(purchases.hint("rebalance", "mobile_number"), "purchases")

    # Initialize by a MinHash of each buyer's products, so similar buyers tend to share a cluster.
    initial_cluster = F.pmod(F.min(F.xxhash64("sku_id")), F.lit(num_clusters))
    assignments = purchases.groupBy("mobile_number").agg(initial_cluster.alias("taste"))
    for _ in range(num_iterations):
        shares = _compute_product_log_shares(purchases, assignments, num_clusters)
        assignments = _assign_clusters(purchases, shares, num_clusters)
    return _top_unpurchased_products(purchases, assignments, shares, top_n)


def _compute_product_log_shares(
    purchases: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute `log_shares`, the log of each product's smoothed share of each cluster's purchases."""
    cluster_counts = F.array(
        *(F.count_if(F.col("taste") == cluster) for cluster in range(num_clusters))
    )
    by_product = purchases.join(assignments, "mobile_number").groupBy("sku_id")
    counts = by_product.agg(
        cluster_counts.alias("buyers"), F.count("*").alias("all_buyers")
    )
    counts = materialize(counts, "taste_counts")
    sums = counts.agg(
        *(F.sum(F.col("buyers")[cluster]) for cluster in range(num_clusters))
    ).first()
    cluster_totals = [total or 0 for total in sums]
    prior = F.col("all_buyers") * (PRIOR_PURCHASES / max(sum(cluster_totals), 1))
    log_shares = F.zip_with(
        "buyers",
        F.lit(cluster_totals),
        lambda buyer_count, total: F.log(
            (buyer_count + prior) / (total + PRIOR_PURCHASES)
        ),
    )
    return counts.select("sku_id", log_shares.alias("log_shares"))


def _assign_clusters(
    purchases: DataFrame, shares: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each buyer's maximum-likelihood cluster (`taste`) and product count (`owned`)."""
    log_likelihoods = F.array(
        *(F.sum(F.col("log_shares")[cluster]) for cluster in range(num_clusters))
    )
    best_cluster = F.array_position("fits", F.array_max("fits")) - 1
    return (
        skew_join(purchases, shares, "sku_id")
        .groupBy("mobile_number")
        .agg(log_likelihoods.alias("fits"), F.count("*").alias("owned"))
        .select("mobile_number", best_cluster.cast("int").alias("taste"), "owned")
    )


def _top_unpurchased_products(
    purchases: DataFrame, assignments: DataFrame, shares: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` highest-ranked products in each buyer's cluster that they have not bought.

    Only the cluster's top `owned + top_n` products are candidates, since the buyer has purchased at
    most `owned` of them.
    """
    product_scores = shares.select(
        "sku_id", F.posexplode("log_shares").alias("taste", "log_share")
    )
    sliced = slice_groups(product_scores, ["taste"], [F.desc("log_share"), "sku_id"])
    join_key = F.struct("taste", "rank").alias("place")
    rankings = apply_window_functions(
        sliced, ["taste"], rank=running_sum(F.lit(1))
    ).select(join_key, "sku_id")
    ranks = F.explode(F.sequence(F.lit(1), F.col("owned") + top_n))
    candidates = assignments.withColumn("rank", ranks).select(
        "mobile_number", "rank", join_key
    )
    position = F.row_number().over(Window.partitionBy("mobile_number").orderBy("rank"))
    return (
        skew_join(candidates, materialize(rankings, "favourites"), "place")
        .join(purchases, ["mobile_number", "sku_id"], "left_anti")
        .select("mobile_number", position.alias("position"), "sku_id")
        .filter(F.col("position") <= top_n)
    )
