"""Sequence packing that places similar documents in the same training context.

Each document's token counts are feature-hashed into a vector and randomly projected to a few
dimensions. A Hilbert curve maps that point to a locality-preserving sort key. The documents are
then range-sorted by key, concatenated and split at sequence boundaries.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import from_raw_bytes, make_text_udf
from tillbook.llm.hilbert import hilbert_keys
from tillbook.llm.tables import store
from tillbook.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tillbook.scaling.windows import apply_window_functions, running_sum, slice_groups

SEQUENCE_TOKENS = 4096
DIMENSIONS = 6

_HASH_BITS = 9
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each and split them into chunks that fill sequences.

    Returns rows of (doc_id, start, length, ids, doc_tokens, sequence_id, offset, curve_key).
    `start` is the chunk's token offset in its document, `offset` is its token offset in its
    sequence, and `ids` holds little-endian uint32 values. All sequences but the last are full.

    A null or empty text produces only `end_id`. Duplicate rows and rows with a null id are packed
    normally. Ties on `curve_key` are broken by id, so the result does not depend on partitioning.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence needs room for a token")
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    directions = np.random.default_rng(seed).standard_normal(
        (2**_HASH_BITS, dimensions)
    )
    encode_udf = make_text_udf(
        partial(
            _encode_with_curve_keys,
            encoder=encoder,
            end_id=end_id,
            directions=directions,
        ),
        "ids binary, doc_tokens long, curve_key long",
    )
    encoded = docs.select(
        "doc_id", encode_udf(F.make_valid_utf8("text")).alias("found")
    )
    # Materialize to keep the row ids stable; they are the join key for the token ids after sorting.
    encoded = encoded.select(
        "doc_id",
        "found.*",
        F.xxhash64("found.ids").alias("content"),
        F.monotonically_increasing_id().alias("row"),
    )
    encoded = store(encoded, "token-ids")
    sort_cols = ["curve_key", "doc_id", "content", "row"]
    sliced = slice_groups(encoded.select(*sort_cols, "doc_tokens"), [], sort_cols)
    end_offsets = apply_window_functions(
        sliced, [], end=running_sum(F.col("doc_tokens"))
    )
    return _split_at_sequence_boundaries(
        encoded.join(end_offsets.select("row", "end"), "row"), sequence_tokens
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate the output of `pack` into rows of (sequence_id, ids, n_tokens, doc_ids, offsets).

    `ids` is padded to `sequence_tokens` unless `n_tokens` is a power of two, which already batches
    efficiently. `offsets` holds the start of each chunk, for building attention masks.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()),
            pad_length.cast("int"),
        )
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_at_sequence_boundaries(docs: DataFrame, sequence_tokens: int) -> DataFrame:
    """Split each document into one chunk per sequence it spans, using its global `end` offset."""
    doc_end = F.col("end")
    doc_start = doc_end - F.col("doc_tokens")
    sequence_id_bounds = (
        F.call_function("div", position, F.lit(sequence_tokens))
        for position in (doc_start, doc_end - 1)
    )
    sequence_start = F.col("sequence_id") * sequence_tokens
    chunk_start = F.greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_tokens) - chunk_start
    return docs.withColumn(
        "sequence_id", F.explode(F.sequence(*sequence_id_bounds))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.substring(
            "ids", start * TOKEN_ID_DTYPE.itemsize + 1, length * TOKEN_ID_DTYPE.itemsize
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
        "curve_key",
    )


def _encode_with_curve_keys(
    texts: pa.Array, encoder: Encoder, end_id: int, directions: np.ndarray
) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    keys = _compute_curve_keys(ids, offsets, directions)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    fields = [
        from_raw_bytes(ids, offsets * TOKEN_ID_DTYPE.itemsize, pa.binary()),
        np.diff(offsets),
        keys,
    ]
    return pa.StructArray.from_arrays(fields, ["ids", "doc_tokens", "curve_key"])


def _compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    num_buckets, dimensions = directions.shape
    row_starts = np.arange(len(offsets) - 1) * num_buckets
    flat_indices = np.repeat(row_starts, np.diff(offsets)) + (
        ids * _FIBONACCI_MULTIPLIER >> 32 - _HASH_BITS
    )
    counts = np.bincount(flat_indices, minlength=len(row_starts) * num_buckets).reshape(
        -1, num_buckets
    )
    # The square roots of the frequencies form a unit vector, so each projection is approximately
    # standard normal, and the logistic function maps it roughly uniformly onto the grid.
    vectors = np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])
    coordinates = 1 / (1 + np.exp(-1.7 * vectors @ directions))
    bits = min(16, 63 // dimensions)
    return hilbert_keys((coordinates * (2**bits - 1)).astype(np.int64), bits)
