"""Corpus operators exposed as `(spark, data_dir)` queries over full Parquet tables.

These are audit views: text, token id and file outputs are reported as digests.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    capture_index,
    decontamination,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tillbook.llm.embedding_dedup import find_near_duplicate_vectors
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.substring_dedup import remove_duplicate_substrings
from tillbook.llm.tables import store, text_or_empty
from tillbook.storage.scratch import new_scratch_path

NUM_SHARDS = 24
# Bytes per record in addition to the text, used by the id.
RECORD_OVERHEAD_BYTES = 8
# Pages have no capture timestamp, so they are all treated as a single crawl.
CRAWL_TIME = datetime(2026, 1, 5, tzinfo=UTC)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 50-word passages and return each document's word counts and text digest."""
    deduped_df = remove_duplicate_substrings(_read_documents(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def warc_capture_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, read them back, and return each record's index entry."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, CRAWL_TIME
    )
    index_df = capture_index.merge_index(
        capture_index.build_sorted_runs(spark, archive_dir)
    )
    return capture_index.build_capture_histories(index_df).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "index_position",
        "url_key",
        "timestamp",
        "capture_number",
        "changed",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses matching each document's full text, a paragraph or a line."""
    licenses_df = scan_licenses(_read_documents(spark, data_dir))
    return licenses_df.withColumn("licenses", F.array_join("licenses", ","))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return clusters_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after adding one more."""
    records_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = sharding.compute_shard(
        F.col("doc_id"), sharding.uniform_shard_weights(NUM_SHARDS + 1)
    )
    sharded_df = sharding.assign_shards(
        store(records_df, "records"), sharding.uniform_shard_weights(NUM_SHARDS)
    )
    return sharded_df.withColumn("grown_shard", scaled_out_shard)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it would be rejected."""
    docs = _read_documents(spark, data_dir)
    classifier_chain = toxicity.fit_chain(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    *subcategories, overall_category = toxicity.CATEGORIES
    return toxicity.score_toxicity(docs, classifier_chain).select(
        "doc_id",
        (F.col(overall_category) > toxicity.THRESHOLD).alias("toxic"),
        F.col(overall_category).alias("score"),
        *(F.col(category).alias(f"{category}_score") for category in subcategories),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram benchmark overlap in words and a digest of matched items."""
    flagged_df = decontamination.mark_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return flagged_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, holding out a third of labels."""
    docs = _read_documents(spark, data_dir)
    hash_bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    is_held_out = hash_bucket.eqNullSafe(1)
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return quality.score_quality(
        docs, quality.fit_quality_model(docs, train_labels_df)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and number of same-label neighbors at cosine >= 0.98."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def hilbert_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document segments produced by packing into 4096-token sequences."""
    return pack_with_checksums(_read_documents(spark, data_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack with the standard tokenizer, by default from `$TOKENIZER_DIR`, and add checksums."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack(docs, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
