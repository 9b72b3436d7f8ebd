"""Detect benchmark contamination in training documents using the positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.phrase_index import (
    build_index,
    find_phrases,
    word_count,
    tokenize_words,
)
from tillbook.llm.tables import (
    join_lookup,
    doc_identity,
    store,
    unique_column_name,
    text_or_empty,
)
from tillbook.scaling.joins import skew_join
from tillbook.storage.scratch import passing_tables

WINDOW_WORDS = 10


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return distinct (item_id, words) rows for each `window`-word n-gram of an item's `text`.

    Items shorter than `window` produce a single window, and items without words produce none.
    """
    tokenized_df = benchmark.select(
        "item_id", tokenize_words(F.col("text")).alias("all_words")
    )
    last_start = F.greatest(F.size("all_words") - window + 1, F.lit(1))
    return (
        tokenized_df.filter(F.size("all_words") > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("all_words", F.col("first"), window).alias("words"))
        .distinct()
    )


def mark_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    index_df: DataFrame | None = None,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `contaminated` columns to the documents.

    `n_hit` counts the words covered by any benchmark window match, and a document with at least
    one is contaminated. `item_ids` lists the distinct matching items in ascending order; items with
    a null ID count towards `n_hit` but are not listed. `slop` allows proximity matches, as in
    `find_phrases`. Pass a prebuilt index of `docs_df` as `index_df` to reuse it across benchmarks.
    """
    hits_df = _find_contaminated_docs(docs_df, benchmark, window, slop, index_df)
    word_counts_df = docs_df.withColumn(
        "n_words", word_count(text_or_empty()).cast("long")
    )
    # A separate join key column avoids shuffling the text when callers drop it afterwards.
    join_key = unique_column_name(word_counts_df)
    joined_df = join_lookup(
        word_counts_df.withColumn(join_key, doc_identity()),
        F.col(join_key),
        hits_df,
        {"n_hit": F.lit(0), "item_ids": F.array()},
    )
    return joined_df.drop(join_key).withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that contain a benchmark window, leaving the rest unchanged."""
    join_key = unique_column_name(docs_df)
    hits_df = _find_contaminated_docs(docs_df, benchmark, window, slop, None).select(
        F.col("document").alias(join_key)
    )
    return docs_df.join(hits_df, doc_identity() == F.col(join_key), "left_anti")


def _find_contaminated_docs(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    index_df: DataFrame | None,
) -> DataFrame:
    """Return (document, n_hit, item_ids) for each contaminated document, keyed by `doc_identity`."""
    with passing_tables(docs_df.sparkSession):
        windows = store(benchmark_windows(benchmark, window), "benchmark-windows")
        matches_df = find_phrases(
            build_index(docs_df) if index_df is None else index_df,
            docs_df,
            windows,
            slop,
        )
        return store(
            _aggregate_hits_by_document(matches_df, windows),
            "benchmark-hits",
            lasting=True,
        )


def _aggregate_hits_by_document(matches_df: DataFrame, windows: DataFrame) -> DataFrame:
    matched_positions = F.sequence("start", F.col("start") + F.size("words") - 1)
    # Pre-aggregate matches per phrase to limit join fan-out when many items share a phrase.
    phrase_hits_df = matches_df.groupBy(
        doc_identity("doc_key").alias("document"), "words"
    ).agg(
        F.array_distinct(F.flatten(F.collect_set(matched_positions))).alias("positions")
    )
    matched_word_count = F.size(F.array_distinct(F.flatten(F.collect_set("positions"))))
    return (
        skew_join(phrase_hits_df, windows, "words")
        .groupBy("document")
        .agg(
            matched_word_count.cast("long").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
