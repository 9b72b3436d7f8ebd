"""Near-duplicate vector detection using an exact, pivot-partitioned range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance, the *radius*.
Each vector is assigned to the cell of its nearest pivot (its home cell). By the triangle
inequality, the pivot of any matching vector is at most two radii further away than its own, so
only vectors near a boundary are replicated to other cells. Each cell is then joined independently
(see Das Sarma, He and Chaudhuri, "ClusterJoin", VLDB 2014). The choice of pivots affects
performance but never the result.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import join_lookup, store, with_component_ids
from tillbook.scaling.forests import label_components
from tillbook.scaling.tiles import tile

MIN_COSINE = 0.98
# Sample one pivot per `CELL_ROWS` vectors; cells larger than `SLICE_ROWS` are split into tiles.
CELL_ROWS = 1024
SLICE_ROWS = 2048
# Maximum total number of components across all pivots, which caps the broadcast at 64 MB.
MAX_PIVOT_COMPONENTS = 8_000_000

# Rounding error in a near-zero distance can reach the square root of the machine epsilon.
_DISTANCE_TOLERANCE = 1e-6
_DISTANCES_PER_BLOCK = 2_000_000


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_rows: int = CELL_ROWS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of (vec_id, embedding, label).

    Two rows are linked if they have the same label and their cosine similarity, in double
    precision, is at least `min_cosine`. `component_id` is the smallest id in the connected
    component, and the row with that id is marked `kept`.

    Identical vectors, including duplicate rows, are always linked. Vectors of different lengths
    never are. A row has no links and is kept if its id or label is null, or if its vector is null,
    zero or has a null or non-finite component.
    """
    keyed_vectors = _with_node_keys(vectors)
    # Deduplicate identical vectors into a single node, weighted by its row count.
    nodes = (
        keyed_vectors.filter(F.col("node").isNotNull())
        .groupBy("node", "space", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    nodes = store(nodes, "distinct-vectors")
    pivots = vectors.sparkSession.sparkContext.broadcast(
        _sample_pivots(nodes, cell_rows)
    )
    node_vectors = nodes.drop("first_id")
    assignments = node_vectors.mapInArrow(
        partial(_place, pivots=pivots, radius=sqrt(max(0, 2 - 2 * min_cosine))),
        f"{node_vectors.schema.toDDL()}, pivot long, at_home boolean",
    )
    cells = assignments.withColumn("cell", F.struct("space", "pivot")).drop(
        "space", "pivot"
    )
    edges = (
        tile(cells, "cell", "node", slice_rows)
        .groupBy("cell", "tile")
        .applyInArrow(
            lambda table: _join_tile(table, min_cosine),
            "a binary, b binary, links long",
        )
    )
    edges = store(edges, "vector-links")

    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    node_stats = with_component_ids(
        nodes.select("node", "first_id", "copies"), edges.select("a", "b")
    )
    node_stats = node_stats.join(link_counts, "node", "left").fillna(0, ["links"])
    component_id = F.coalesce("component_id", "vec_id")
    # Rows without a node use their id as the join key, to avoid skew on null.
    join_key = F.coalesce("node", F.col("vec_id").cast("string").cast("binary"))
    return join_lookup(
        keyed_vectors.select("vec_id", "node"), join_key, node_stats
    ).select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_node_keys(vectors: DataFrame) -> DataFrame:
    """Add hash keys: `space` (label and length) and `node` (null if the row cannot be linked)."""
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    is_valid = (
        has_id_and_label & is_finite & F.exists(embedding, lambda value: value != 0)
    )
    space_key = F.concat_ws(" ", F.size(embedding), F.col("label").cast("string"))
    node_key = F.concat_ws(
        " ", *(F.xxhash64(F.lit(seed), embedding) for seed in (0, 1)), space_key
    )
    return vectors.select(
        "vec_id",
        "embedding",
        F.unhex(F.md5(space_key)).alias("space"),
        F.when(is_valid, F.unhex(F.md5(node_key))).alias("node"),
    )


def _sample_pivots(nodes: DataFrame, cell_rows: int) -> dict[bytes, np.ndarray]:
    """Sample pivots and return them as unit vectors, grouped by space.

    Taking the smallest hashes gives a uniform sample, so larger spaces get more pivots.
    """
    num_nodes, max_dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    num_pivots = min(
        ceil(num_nodes / cell_rows), MAX_PIVOT_COMPONENTS // (max_dim or 1)
    )
    sample = (
        nodes.orderBy("node").limit(num_pivots).select("space", "embedding").toArrow()
    )
    embeddings = sample["embedding"].combine_chunks()
    return {
        space: _to_unit_vectors(embeddings.take(indices))
        for space, indices in _group_indices_by_space(sample).items()
    }


def _group_indices_by_space(nodes: pa.Table | pa.RecordBatch) -> dict[bytes, list[int]]:
    indices_by_space = defaultdict(list)
    for index, space in enumerate(nodes["space"].to_pylist()):
        indices_by_space[space].append(index)
    return indices_by_space


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaled losslessly so squares cannot overflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    values = _to_scaled_matrix(embeddings)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _place(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, radius: float
) -> Iterator[pa.RecordBatch]:
    """Yield each node once for its home cell and once for each cell it is replicated to."""
    for batch in batches:
        # A space with no sampled pivot is treated as a single cell.
        home_cells = np.zeros(len(batch), np.int64)
        for space, indices in _group_indices_by_space(batch).items():
            if (space_pivots := pivots.value.get(space)) is None:
                continue
            num_blocks = min(
                len(indices),
                ceil(len(indices) * len(space_pivots) / _DISTANCES_PER_BLOCK),
            )
            for block in np.array_split(indices, num_blocks):
                home_cells[block], replica_mask = _assign_cells(
                    _to_unit_vectors(batch["embedding"].take(block)),
                    space_pivots,
                    radius,
                )
                replica_rows, replica_cells = np.nonzero(replica_mask)
                for start in range(0, len(replica_cells), len(batch)):
                    chunk = slice(start, start + len(batch))
                    yield _append_cell_columns(
                        batch.take(block[replica_rows[chunk]]),
                        replica_cells[chunk],
                        at_home=False,
                    )
        yield _append_cell_columns(batch, home_cells, at_home=True)


def _append_cell_columns(
    nodes: pa.RecordBatch, pivots: np.ndarray, at_home: bool
) -> pa.RecordBatch:
    flags = pa.array(np.full(len(nodes), at_home))
    return nodes.append_column("pivot", pa.array(pivots)).append_column(
        "at_home", flags
    )


def _assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a (vector, cell) mask of where to replicate it."""
    distances = _pairwise_distances(unit_vectors, pivots)
    home_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1, keepdims=True)
    in_range = distances - min_distances <= 2 * radius + _DISTANCE_TOLERANCE
    # In Euclidean space the cell boundary is a hyperplane; the distance to it is a tighter bound.
    pivot_distances = _pairwise_distances(pivots[home_cells], pivots)
    in_range &= (
        distances**2 - min_distances**2
        <= 2 * radius * pivot_distances + _DISTANCE_TOLERANCE
    )
    # Replicate in only one direction between two cells, so each pair is compared once. Choosing
    # the direction by parity balances the load.
    cell_offset = np.arange(len(pivots)) - home_cells[:, None]
    return home_cells, in_range & (cell_offset != 0) & (
        (cell_offset > 0) == (cell_offset % 2 == 0)
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _join_tile(table: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node `a` in the tile with its link count and its component root `b`."""
    values = _to_scaled_matrix(table["embedding"].combine_chunks())
    norms = np.linalg.norm(values, axis=1)
    sides, at_home, copies = (
        table[name].to_numpy() for name in ("side", "at_home", "copies")
    )
    pairs = []
    for side in np.unique(sides):
        left_rows = np.flatnonzero(at_home & (sides == side))
        right_rows = np.flatnonzero(sides == -side)
        cosines = values[left_rows] @ values[right_rows].T
        cosines /= np.outer(norms[left_rows], norms[right_rows])
        # Pairs of home nodes appear twice, so keep one. Pairs of replicas are compared elsewhere.
        is_unique_pair = ~at_home[right_rows] | (left_rows[:, None] < right_rows)
        left_matches, right_matches = np.nonzero(
            (cosines >= min_cosine) & is_unique_pair
        )
        pairs.append((left_rows[left_matches], right_rows[right_matches]))
    src, dst = map(np.concatenate, zip(*pairs))
    link_counts = np.zeros(len(table), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = label_components(src, dst, len(table))
    edges = pa.table(
        {"a": table["node"], "b": table["node"].take(roots), "links": link_counts}
    )
    return edges.filter(link_counts > 0)
