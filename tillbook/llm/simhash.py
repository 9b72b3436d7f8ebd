"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and a fingerprint byte index.

Fingerprints within Hamming distance d share at least 8 - d of their eight bytes. An inverted index
maps (position, byte) to a posting list of fingerprints. The Hamming distance is only computed for
candidate pairs that co-occur in at least the guaranteed minimum number of posting lists.

With only 8 * 256 posting lists, each list would grow with the corpus. The index is therefore
sharded by the first few bytes a pair shares, and each shard indexes the later positions. Larger
corpora use more leading bytes, which affects the cost but not which pairs match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import Words, make_text_udf, concat_ranges, find_run_starts
from tillbook.llm.tables import (
    doc_identity,
    doc_key,
    store,
    unique_column_name,
    with_component_ids,
)
from tillbook.scaling.forests import label_components
from tillbook.scaling.joins import skew_join
from tillbook.scaling.tiles import tile

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Maximum average shard size, and the size above which a single shard is split into tiles.
SHARD_ROWS = 64
SLICE_ROWS = 512

_FINGERPRINT_BYTES = 8
_BATCH_ROWS = 2048
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, doc_key, kept) for each input row.

    Documents match if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the smallest id in the connected component, including the document's own;
    it is null only if every id in the component is null. `kept` flags that document and its
    duplicate rows. Texts with no words have fingerprint 0 and are matched like any other.
    """
    node = fingerprint(F.col("text"), shingle_words).alias("node")
    fingerprints_df = store(
        docs.select("doc_id", doc_key().alias("doc_key"), node), "fingerprints"
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
    nodes_df = store(
        fingerprints_df.groupBy("node").agg(F.min(sort_key).alias("first_id")),
        "distinct-prints",
    )
    components_df = with_component_ids(
        nodes_df, build_spanning_edges(nodes_df.select("node"), max_distance)
    )
    canonical_doc = F.col("component_id")
    return skew_join(fingerprints_df, components_df.drop("first_id"), "node").select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        canonical_doc["doc_id"].alias("component_id"),
        "doc_key",
        (sort_key == canonical_doc).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing one with the smallest id."""
    join_key = unique_column_name(docs)
    canonical_df = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "kept"
    )
    canonical_df = store(
        canonical_df.select(doc_identity("doc_key").alias(join_key)).distinct(),
        "first-copies",
    )
    return (
        docs.withColumn(join_key, doc_identity())
        .dropDuplicates([join_key])
        .join(canonical_df, join_key)
        .drop(join_key)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a signed long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words`
    consecutive words (all words for shorter texts) is joined with spaces and hashed with XXH64.
    A fingerprint bit is set if it is set in more than half of the shingle hashes.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def build_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: float = SHARD_ROWS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `max_distance`.

    The input must be a single column of distinct fingerprints. Each task reduces its matching
    pairs to a spanning forest, so a dense cluster produces few rows.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "Only fingerprints within 0 to 7 bits are sure to share a byte"
        )
    num_fingerprints = fingerprints_df.count()
    leading = 1
    while (
        leading < _FINGERPRINT_BYTES - max_distance
        and num_fingerprints > shard_rows * 256**leading
    ):
        leading += 1
    # At most `max_distance` bytes differ, so the first `leading` shared bytes are in this range.
    shard_keys = map(_shard, combinations(range(leading + max_distance), leading))
    postings_df = fingerprints_df.toDF("node").withColumn(
        "shard", F.explode(F.array(*shard_keys))
    )
    return (
        tile(postings_df, "shard", "node", slice_rows)
        .repartition("shard", "tile")
        .sortWithinPartitions("shard", "tile")
        .mapInArrow(
            partial(_find_edges, leading=leading, max_distance=max_distance),
            "a long, b long",
        )
    )


def _shard(positions: tuple[int, ...]) -> Column:
    """Build a shard key from the bytes at `positions`, with a position bitmask in the low byte."""
    shifted_bytes = (
        F.shiftleft(
            F.shiftright("node", 8 * position).bitwiseAND(255), 8 * key_position
        )
        for key_position, position in enumerate(positions, start=1)
    )
    return sum(shifted_bytes, F.lit(sum(1 << position for position in positions)))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    word_bytes = words.values.cast(pa.binary())
    starts = words.window_starts(shingle_words)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    full_shingles = pc.binary_join_element_wise(
        *(word_bytes.take(starts + offset) for offset in range(shingle_words)), b" "
    )
    short_shingles = pc.binary_join(
        pa.ListArray.from_arrays(words.bounds, word_bytes).take(short_rows), b" "
    )
    shingles = pa.concat_arrays([full_shingles, short_shingles]).to_numpy(
        zero_copy_only=False
    )
    rows = np.concatenate([words.rows[starts], short_rows])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(rows)
    )
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _find_edges(
    batches: Iterator[pa.RecordBatch], leading: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        fingerprints = batch["node"].to_numpy()
        left, right = _find_candidate_pairs(
            batch, _FINGERPRINT_BYTES - max_distance - leading
        )
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = nodes[
            label_components(
                node_indices[left[is_match]], node_indices[right[is_match]], len(nodes)
            )
        ]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into small batches aligned to tile boundaries."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = pa.concat_batches([*pending, batch.slice(start, _BATCH_ROWS)])
            last_tile_start = find_run_starts(
                rows["shard"].to_numpy(), rows["tile"].to_numpy()
            )[-1]
            yield rows.slice(0, last_tile_start)
            pending = [rows.slice(last_tile_start)]
    yield from pending


def _find_candidate_pairs(
    rows: pa.RecordBatch, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that co-occur in at least `min_matches` posting lists of their tile."""
    fingerprints, shards, tiles, sides = (
        rows[name].to_numpy() for name in ("node", "shard", "tile", "side")
    )
    tile_ids = find_run_starts(shards, tiles).searchsorted(
        np.arange(len(rows)), "right"
    )
    if not min_matches:
        return _find_posting_pairs(tile_ids, sides)
    # The shard key's low byte is a bitmask of its leading positions; index only the later ones.
    row, position = np.nonzero(
        (shards & 255)[:, None] >> np.arange(_FINGERPRINT_BYTES) == 0
    )
    byte = fingerprints[row] >> 8 * position & 255
    left, right = _find_posting_pairs(
        (tile_ids[row] * _FINGERPRINT_BYTES + position) * 256 + byte, sides[row]
    )
    pairs, match_counts = np.unique(row[left] << 32 | row[right], return_counts=True)
    return np.divmod(pairs[match_counts >= min_matches], 1 << 32)


def _find_posting_pairs(
    list_ids: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of postings in the same posting list whose tile sides must be compared."""
    keys = 2 * list_ids + (sides > 0)
    order = np.argsort(keys, kind="stable")
    keys, sides = keys[order], sides[order]
    match_starts = np.where(
        sides == 0, np.arange(len(keys)) + 1, keys.searchsorted(keys, "right")
    )
    match_counts = keys.searchsorted(keys | 1, "right") - match_starts
    return (
        np.repeat(order, match_counts),
        order[concat_ranges(match_starts, match_counts)],
    )
