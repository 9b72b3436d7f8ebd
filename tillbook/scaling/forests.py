"""In-memory connected components for edge lists small enough to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node reachable via edges (a, b)."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert a partition's (a, b) edges to (node, component) rows, using node IDs as labels."""
    edge_batches = list(batches)
    if edge_batches:
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in edge_batches]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        root_indices = label_components(
            *np.split(endpoints.indices.to_numpy(), 2), len(nodes)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(root_indices)})
