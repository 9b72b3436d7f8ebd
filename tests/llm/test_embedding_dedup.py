import math
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    TABLE_SCHEMAS,
    query_duckdb,
    make_df,
    reference_components,
    with_colliding_columns,
    write_corpus,
)
from tillbook.llm import queries, statements
from tillbook.llm.embedding_dedup import find_near_duplicate_vectors


def make_random_vectors(count, dimensions):
    """Generate unnormalized random vectors. In low dimensions, many edges cross cell boundaries."""
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_normal((count, dimensions)).astype(np.float32)
    vectors[: count // 3] = vectors[0]
    labels = rng.choice([0, 0, 0, 0, 1], count)
    return list(zip(rng.permutation(count).tolist(), vectors.tolist(), labels.tolist()))


def brute_force_components(rows, min_cosine):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= min_cosine) & (labels == labels[:, None])
    edges = ids[np.argwhere(np.triu(adjacency, 1))]
    degrees = Counter(edges.ravel().tolist())
    components = reference_components(ids.tolist(), edges.tolist())
    return [
        (vec_id, degrees[vec_id], component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "cell_rows", "slice_rows"),
    [(4, 0.98, 10, 2048), (4, 0.98, 200, 40), (16, 0.7, 40, 100)],
)
def test_partitioning_and_tiling_find_each_edge_once(
    spark, dimensions, min_cosine, cell_rows, slice_rows
):
    rows = make_random_vectors(1200, dimensions)
    vectors = make_df(spark, rows, TABLE_SCHEMAS["embeddings"])
    expected = brute_force_components(rows, min_cosine)
    assert sum(0 < degree < 10 for _, degree, _, _ in expected) > 200
    assert_rows_equal(
        find_near_duplicate_vectors(vectors, min_cosine, cell_rows, slice_rows),
        expected,
    )


def test_embedding_dedup_matches_reference_sql(spark, tmp_path):
    data_dir = write_corpus(tmp_path, embeddings=make_random_vectors(150, 3))
    assert_rows_equal(
        queries.embedding_dedup(spark, data_dir),
        query_duckdb(data_dir, statements.VECTOR_GROUPS_SQL)[1],
    )


def test_edge_case_vectors_are_clustered_as_documented(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [
        (10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (None, [1.0, 1.0], 0),
    ]
    isolated_rows += [
        (32, [1.0, 1.0], 1),
        (33, [1.0, 1.0, 0.0], 0),
        (34, [-1.0, -1.0], 0),
    ]
    connected_rows = [
        (2, [1.0, 1.0], 0),
        (2, [1.0, 1.0], 0),
        (1, [1e300, 1e300], 0),
        (3, [1e-300] * 2, 0),
    ]
    vectors = make_df(
        spark,
        isolated_rows + connected_rows,
        "vec_id long, embedding array<double>, label int",
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows]
    expected += [(vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in connected_rows]
    assert_rows_equal(
        find_near_duplicate_vectors(with_colliding_columns(vectors), cell_rows=1),
        expected,
    )
