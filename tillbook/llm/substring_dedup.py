"""Remove substrings that occur in an earlier document, using prefix doubling.

Windows are hashed as in Karp, Miller and Rosenberg (STOC 1972): a window's hash (the `name`
columns) combines the hashes of its two halves. The search uses the same lengths, by default 13,
25 and 50 words. Only windows duplicated across documents at one length are extended to the next,
until none remain or the full length is reached. Longer duplicates are chains of full windows.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) lets the shorter levels skip most
positions. Each full window has an *anchor*, its sub-window with the minimum hash. Equal windows
select equal anchors, so no duplicates are missed, and a *run* of about 13 adjacent windows shares
one anchor and one row.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Words,
    iter_chunk_slices,
    make_text_udf,
    concat_ranges,
    find_run_starts,
)
from tillbook.llm.tables import (
    join_lookup,
    doc_identity,
    doc_key,
    store,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillbook.scaling.joins import skew_join
from tillbook.storage.scratch import passing_tables

WINDOW_WORDS = 50
LEVELS = 3

_LOCATION_SCHEMA = "doc_id long, doc_key long, start int, windows int"
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
# Odd multipliers from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, levels: int = LEVELS
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the input, so a passage is removed even if its earlier copy is also removed. Replaces `text`
    with the remaining words, each with its trailing whitespace, and adds `n_words` (input word
    count), `n_removed` and `removed_spans` (zero-based, end-exclusive word offsets).

    Texts with nothing to remove, including nulls, are returned unchanged. Duplicates within a
    document or between rows with the same id are kept. Rows with a null id are never matched.
    """
    result_col = unique_column_name(docs)
    return with_struct_fields(
        _with_dedup_result(docs, result_col, window, levels), F.col(result_col)
    ).drop(result_col)


def cut_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, length_column: str | None = None
) -> DataFrame:
    """Like `remove_duplicate_substrings`, but add no columns and drop fully removed documents.

    For modified texts, `length_column` is updated to the new character count.
    """
    result_col = unique_column_name(docs)
    result = F.col(result_col)
    is_unchanged = result["n_removed"] == 0
    updates = {"text": result["text"]}
    if length_column in docs.columns:
        new_length = F.length(result["text"]).cast(docs.schema[length_column].dataType)
        updates[length_column] = F.when(is_unchanged, F.col(length_column)).otherwise(
            new_length
        )
    return (
        _with_dedup_result(docs, result_col, window, LEVELS)
        .filter(is_unchanged | (result["n_removed"] < result["n_words"]))
        .withColumns(updates)
        .drop(result_col)
    )


def find_duplicate_windows(
    docs: DataFrame, window: int, levels: int = LEVELS
) -> DataFrame:
    """Return (doc_id, doc_key, start, windows) for runs of windows also found under a smaller id.

    Two windows are considered equal if both their 64-bit hashes and their anchor hashes match.
    """
    if window < 2 or levels < 2:
        raise ValueError("Doubling needs windows of two words and two levels at least")
    lengths = doubling_lengths(window)[-levels:]
    anchor_col = f"name_{lengths[-2]}"
    texts_df = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        doc_key().alias("doc_key"),
        text_or_empty().alias("text"),
    )
    hash_schema = ", ".join(f"name_{length} long" for length in lengths)
    runs_df = store(
        texts_df.mapInArrow(
            partial(_generate_runs, lengths=lengths),
            f"{_LOCATION_SCHEMA}, {hash_schema}",
        ),
        "runs",
    )
    location_cols = runs_df.columns[:4]
    for length in lengths[:-1]:
        runs_df = store(
            _filter_shared_hashes(runs_df, f"name_{length}"), f"repeats-{length}"
        )
        if runs_df.isEmpty():
            return runs_df.select(location_cols)

    # Most remaining runs exactly duplicate an earlier run and are resolved as a single row. Expand
    # the rest into individual windows if their anchor still occurs in a different context elsewhere.
    composite_hash = F.struct(anchor_col, f"name_{window}")
    runs_df = store(
        _flag_duplicates(runs_df.withColumn("name", composite_hash)), "judged-runs"
    )
    unresolved_df = _filter_shared_hashes(runs_df.filter(~F.col("is_copy")), anchor_col)
    join_key = doc_identity("doc_key").alias("document")
    runs_by_doc_df = unresolved_df.groupBy(join_key).agg(
        F.collect_set(F.struct("start", "windows", anchor_col)).alias("runs")
    )
    windows_df = skew_join(
        texts_df.select("*", join_key), runs_by_doc_df, "document"
    ).mapInArrow(
        partial(_expand_runs_to_windows, lengths=lengths),
        f"{_LOCATION_SCHEMA}, {anchor_col} long, name_{window} long",
    )
    windows_df = _flag_duplicates(
        store(windows_df, f"repeats-{window}").withColumn("name", composite_hash)
    )
    return (
        runs_df.filter("is_copy")
        .select(location_cols)
        .union(windows_df.filter("is_copy").select(location_cols))
    )


def doubling_lengths(window: int) -> list[int]:
    """Return lengths from 1 to `window`, each double the previous (minus one if halves overlap)."""
    return [*doubling_lengths((window + 1) // 2), window] if window > 1 else [1]


def _with_dedup_result(
    docs: DataFrame, name: str, window: int, levels: int
) -> DataFrame:
    """Add a struct column `name` with the deduplicated text, word counts and removed spans."""
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + window - 1).alias("end")
    )
    join_key = doc_identity("doc_key").alias("document")
    with passing_tables(docs.sparkSession):
        duplicates_by_doc = find_duplicate_windows(docs, window, levels).groupBy(
            join_key
        )
        spans_df = store(
            duplicates_by_doc.agg(F.collect_set(span).alias(name)),
            "repeated-spans",
            lasting=True,
        )
    result = make_text_udf(_remove_spans, _CLEANED_SCHEMA)(
        "text", F.col("text").isNull(), name
    )
    return join_lookup(docs, doc_identity(), spans_df).withColumn(name, result)


def _filter_shared_hashes(runs_df: DataFrame, name: str) -> DataFrame:
    """Keep the rows whose hash in column `name` occurs under more than one `doc_id`."""
    hash_flags_df = runs_df.groupBy(name).agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    return skew_join(runs_df, hash_flags_df.filter("shared").select(name), name)


def _flag_duplicates(rows: DataFrame) -> DataFrame:
    """Replace the `name` hash column with `is_copy`, true if the hash occurs under a smaller id."""
    first_ids_df = rows.groupBy("name").agg(F.min("doc_id").alias("first_id"))
    is_duplicate = F.col("doc_id") > F.col("first_id")
    return (
        skew_join(rows, first_ids_df, "name")
        .withColumn("is_copy", is_duplicate)
        .drop("name", "first_id")
    )


def _compute_window_hashes(words: Words, window: int) -> dict[int, np.ndarray]:
    """Return the hash of the window starting at each word, for each doubling length."""
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes_by_length = {1: word_hashes[encoded.indices.to_numpy()]}
    for half, length in pairwise(doubling_lengths(window)):
        combined = (
            hashes_by_length[half][: half - length] * _STEP
            + hashes_by_length[half][length - half :]
        )
        hashes_by_length[length] = (combined ^ (combined >> 31)) * _MIX
    return {
        length: hashes.view(np.int64) for length, hashes in hashes_by_length.items()
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes (high 32 bits)."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes))
    for half, length in pairwise(doubling_lengths(width)):
        minima = np.minimum(minima[: half - length], minima[length - half :])
    return minima & 0xFFFFFFFF


def _generate_runs(
    batches: Iterator[pa.RecordBatch], lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run, with an anchor hash per short length and a hash of all its windows."""
    *short_lengths, window = lengths
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = Words.of(docs["text"])
        starts = words.window_starts(window)
        if not len(starts):
            continue
        hashes, rows = _compute_window_hashes(words, window), words.rows[starts]
        anchors = _sliding_argmin(
            hashes[short_lengths[0]], window - short_lengths[-1] + 1
        )[starts]
        run_starts = find_run_starts(rows, hashes[short_lengths[-1]][anchors])
        yield pa.record_batch(
            _build_location_columns(
                docs,
                words,
                rows[run_starts],
                starts[run_starts],
                np.diff(run_starts, append=len(starts)),
            )
            | {
                f"name_{length}": hashes[length][anchors[run_starts]]
                for length in short_lengths
            }
            | {f"name_{window}": np.add.reduceat(hashes[window][starts], run_starts)}
        )


def _expand_runs_to_windows(
    batches: Iterator[pa.RecordBatch], lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    """Explode each document's `runs` into one row per full window, keeping the anchor hash."""
    half, window = lengths[-2:]
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = Words.of(docs["text"])
        run_starts, run_lengths, anchor_hashes = (
            field.to_numpy() for field in docs["runs"].flatten().flatten()
        )
        rows = np.repeat(np.arange(len(docs)), docs["runs"].value_lengths().to_numpy())
        starts = concat_ranges(words.bounds[rows] + run_starts, run_lengths)
        yield pa.record_batch(
            _build_location_columns(
                docs, words, np.repeat(rows, run_lengths), starts, np.ones_like(starts)
            )
            | {f"name_{half}": np.repeat(anchor_hashes, run_lengths)}
            | {f"name_{window}": _compute_window_hashes(words, window)[window][starts]}
        )


def _build_location_columns(
    docs: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
) -> dict[str, pa.Array | np.ndarray]:
    return {
        "doc_id": docs["doc_id"].take(rows),
        "doc_key": docs["doc_key"].take(rows),
        "start": (starts - words.bounds[rows]).astype(np.int32),
        "windows": windows.astype(np.int32),
    }


def _remove_spans(texts: pa.Array, missing: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping `spans`, if any, and remove the words they cover."""
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    n_words = Words.of(texts).counts
    n_removed = np.zeros_like(n_words)
    merged_spans = [[] for _ in cleaned_texts]
    for row in np.flatnonzero(spans.is_valid()):
        start_counts, end_counts = (
            np.bincount(field, minlength=n_words[row] + 1)
            for field in spans[row].values.flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts) > 0
        cleaned_texts[row] = b"".join(
            compress(_WORD_AND_SPACE.findall(cleaned_texts[row]), ~is_removed)
        ).rstrip()
        boundaries = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()
        n_removed[row], merged_spans[row] = is_removed.sum(), list(
            zip(boundaries[::2], boundaries[1::2])
        )
    text = pa.array(cleaned_texts, pa.binary(), mask=np.asarray(missing)).view(
        pa.string()
    )
    fields = [text, n_words, n_removed, pa.array(merged_spans, pa.list_(_SPAN_TYPE))]
    return pa.StructArray.from_arrays(
        fields, ["text", "n_words", "n_removed", "removed_spans"]
    )
