"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables, and processes the full output of the previous stage.
All stages except the last preserve the input columns, including any extra ones. Null text is
treated as empty, nulls in other columns pass through, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import decontamination, simhash, substring_dedup, toxicity
from tillbook.llm.queries import pack_with_checksums, read_corpus_table
from tillbook.llm.tables import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier chain trained on the labelled documents in `sf_dir`.

    If there are no labels, nothing is dropped. Duplicate rows get the same prediction.
    """
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_chain(training_docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id from each cluster.

    Clusters are connected components of fingerprints within Hamming distance 3. Duplicate rows
    belong to the same cluster, as do all texts with no words.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id.

    Documents left with no content are dropped, and `n_chars` is updated when the text changes.
    Rows that share an id, or have a null id, are not deduplicated against each other.
    """
    return substring_dedup.cut_repeats(docs, length_column="n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks, with their token ids, packed into 4096-token sequences."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
