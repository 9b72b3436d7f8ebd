"""Apply one corpus operator to a whole input, and write its result to a new folder."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import (
    capture_index,
    decontamination,
    embedding_dedup,
    licenses,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from tillbook.session import create_session


def _drop_toxic(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep the documents that a classifier chain does not reject."""
    chain = toxicity.fit_chain(*_read_training_data(spark, options))
    return toxicity.drop_toxic(
        spark.read.parquet(options.input), chain, options.threshold
    )


def _score_quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add to each document the probability that it is good."""
    model = quality.fit_quality_model(*_read_training_data(spark, options))
    return quality.score_quality(spark.read.parquet(options.input), model)


def _read_training_data(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(options.examples or options.input), spark.read.parquet(
        options.labels
    )


def _drop_near_duplicates(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints lie close together."""
    docs = spark.read.parquet(options.input)
    return simhash.drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    )


def _cut_repeats(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Cut out the passages that a document with a smaller id holds too."""
    docs = spark.read.parquet(options.input)
    return substring_dedup.cut_repeats(docs, options.window, options.length_column)


def _drop_contaminated(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep the documents that quote no benchmark item."""
    docs = spark.read.parquet(options.input)
    benchmark = spark.read.parquet(options.benchmark)
    return decontamination.drop_contaminated(
        docs, benchmark, options.window, options.slop
    )


def _scan_licenses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the known licences in each document."""
    known = spark.read.parquet(options.licenses) if options.licenses else None
    return licenses.scan_licenses(spark.read.parquet(options.input), known)


def _group_vectors(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Group the nearly equal embeddings of each label."""
    vectors = spark.read.parquet(options.input)
    return embedding_dedup.find_near_duplicate_vectors(vectors, options.min_cosine)


def _pack(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn documents into padded training sequences in which neighbours are alike."""
    docs = spark.read.parquet(options.input)
    pieces = packing.pack(
        docs, options.tokenizer, options.end_id, options.sequence_tokens
    )
    return packing.assemble_sequences(pieces, options.pad_id, options.sequence_tokens)


def _shard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deal rows to shards by their key, in proportion to the weights."""
    weights = dict(enumerate(options.weights or [1.0] * options.shards))
    sharding.write_shards(
        spark.read.parquet(options.input), options.output, weights, options.key
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write pages as WARC archives, with revisit records for copies."""
    pages = spark.read.parquet(options.input)
    crawl_time = options.crawl_time or datetime.now(UTC)
    warc.write_archives(
        pages, options.output, crawl_time, time_column=options.time_column
    )


def _index_archives(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the captures in a folder of WARC archives into an ordered history per URL."""
    index = capture_index.merge_index(
        capture_index.build_sorted_runs(spark, options.input)
    )
    return capture_index.build_capture_histories(index)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook.llm", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, **defaults: float | str) -> argparse.ArgumentParser:
        name = action.__name__.removeprefix("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.add_argument("input", help="file or folder to read")
        added.add_argument("output", help="folder to write, which must not exist yet")
        for setting, value in defaults.items():
            flag = f"--{setting.replace('_', '-')}"
            added.add_argument(
                flag, type=type(value), default=value, help="default: %(default)s"
            )
        added.set_defaults(action=action)
        return added

    for learner in (
        command(_drop_toxic, threshold=toxicity.THRESHOLD),
        command(_score_quality),
    ):
        learner.add_argument(
            "--labels", required=True, help="table of doc_id and 0/1 labels"
        )
        learner.add_argument(
            "--examples", help="the labelled documents, if not in the input"
        )
    command(
        _drop_near_duplicates,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    command(_cut_repeats, window=substring_dedup.WINDOW_WORDS, length_column="n_chars")
    search = command(_drop_contaminated, window=decontamination.WINDOW_WORDS, slop=0)
    search.add_argument("--benchmark", required=True, help="table of item_id and text")
    command(_scan_licenses).add_argument(
        "--licenses", help="own table of license_id and text"
    )
    command(_group_vectors, min_cosine=embedding_dedup.MIN_COSINE)
    pack = command(_pack, sequence_tokens=packing.SEQUENCE_TOKENS, pad_id=0)
    pack.add_argument("--tokenizer", required=True, help="JSON file of the tokenizer")
    pack.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    layout = command(_shard, key="doc_id").add_mutually_exclusive_group(required=True)
    layout.add_argument("--shards", type=int, help="so many shards of equal weight")
    layout.add_argument(
        "--weights", type=float, nargs="+", help="the weight of each shard"
    )
    archive = command(_archive)
    archive.add_argument(
        "--time-column", help="column with each page's time of capture"
    )
    archive.add_argument(
        "--crawl-time", type=datetime.fromisoformat, help="for pages without one"
    )
    command(_index_archives)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command. Those with a file layout of their own have written it on return."""
    options = _build_parser().parse_args(arguments)
    result = options.action(
        SparkSession.getActiveSession() or create_session(), options
    )
    if result is not None:
        result.write.parquet(options.output)
