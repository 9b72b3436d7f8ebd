"""Connected components of a graph by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scaling import forests
from tillbook.scaling.joins import skew_join
from tillbook.storage.scratch import checkpoint, materialize

cloudpickle.register_pickle_by_value(forests)

MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) rows for the (a, b) edges, using a node ID as the component label.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, using
    a new seed. This shrinks the graph by a constant factor in expectation, so even a long chain
    takes only a logarithmic number of iterations, each cheaper than the last. Once at most
    `max_edges_per_task` edges remain, further iterations are not worth the overhead and a single
    task labels the rest. Nodes that have only self-loops are omitted.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while edges.count() > max_edges_per_task:
        representatives = checkpoint(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            joined_df = skew_join(
                edges, representatives.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined_df.withColumn(endpoint, F.col("component")).drop("component")
        edges = _deduplicate_edges(edges)

    labels = edges.coalesce(1).mapInArrow(
        forests.label_nodes, edges.toDF("node", "component").schema
    )
    for representatives in reversed(contractions):
        labeled_df = skew_join(
            representatives, labels.toDF("component", "final"), "component", "left"
        )
        labels = labeled_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges and self-loops, and materialize the result as a table.

    A checkpoint would preserve Spark's size estimate, which is cubed on every iteration. After a
    dozen iterations the estimate has so many digits that query planning takes minutes.
    """
    normalized_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(
        normalized_edges.filter(F.col("a") != F.col("b")).distinct(), "edges"
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
