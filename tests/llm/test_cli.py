import os

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_rows_equal
from tests.llm.corpora import generate_text, write_corpus
from tillbook.llm.cli import main
from tillbook.llm.queries import TOKENIZER_FILE


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that writes to a directory named after the command and returns it."""

    def run_command(command, input_path, *options):
        main([command, input_path, str(tmp_path / command), *map(str, options)])
        return str(tmp_path / command)

    return run_command


def test_commands_can_be_chained(spark, tmp_path, run):
    shared_text = generate_text(1, 60)
    unique_text = generate_text(2, 90)
    item_text = generate_text(3, 12)
    documents = [
        (1, shared_text),
        (2, shared_text),
        (3, f"{unique_text} {shared_text}"),
        (4, f"{generate_text(4, 30)} {item_text}"),
    ]
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=[(1, item_text)])
    cleaned_path = run(
        "cut-repeats", run("drop-near-duplicates", f"{data_dir}/documents.parquet")
    )
    cleaned_path = run(
        "drop-contaminated",
        cleaned_path,
        "--benchmark",
        f"{data_dir}/benchmark.parquet",
    )
    shards_path = run("shard", cleaned_path, "--weights", 1e-9, 1)
    result = spark.read.parquet(shards_path).select("doc_id", "text", "shard")
    assert_rows_equal(result, [(1, shared_text, 1), (3, unique_text, 1)])

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed_path = run(
        "pack",
        shards_path,
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        2,
        "--sequence-tokens",
        60,
    )
    *full_sequences, last_sequence = (
        spark.read.parquet(packed_path).orderBy("sequence_id").collect()
    )
    assert {row.n_tokens for row in full_sequences} == {60}
    assert {
        doc_id for row in (*full_sequences, last_sequence) for doc_id in row.doc_ids
    } == {1, 3}


def test_archives_are_indexed_and_never_overwritten(spark, tmp_path, run):
    pages = [
        (1, "http://example.org/a", "x" * 100),
        (2, "https://www.example.org/a/", "x" * 100),
    ]
    input_path = f"{write_corpus(tmp_path, pages=pages)}/pages.parquet"
    index_path = run(
        "index-archives",
        run("archive", input_path, "--crawl-time", "2025-06-01T12:00:00Z"),
    )
    assert_rows_equal(
        spark.read.parquet(index_path).select(
            "record_type", "timestamp", "capture_number"
        ),
        [("response", "20250601120000", 1), ("revisit", "20250601120000", 2)],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("archive", input_path)


def test_classifiers_accept_separate_training_data(spark, tmp_path, small_corpus, run):
    input_path = f"{write_corpus(tmp_path, documents=[(1, generate_text(1, 200))])}/documents.parquet"
    training_args = ["--labels", f"{small_corpus}/labels.parquet"]
    training_args += ["--examples", f"{small_corpus}/documents.parquet"]
    scored_path = run(
        "score-quality", run("drop-toxic", input_path, *training_args), *training_args
    )
    assert_rows_equal(
        spark.read.parquet(scored_path)
        .filter("score BETWEEN 0 AND 1")
        .select("doc_id"),
        [(1,)],
    )


def test_license_scan_and_vector_grouping_output_one_row_per_input(
    spark, tmp_path, run
):
    vectors = [(1, [1.0, 0.0], 0), (2, [1.0, 0.4], 0)]
    data_dir = write_corpus(
        tmp_path, documents=[(1, "Released under MIT.")], embeddings=vectors
    )
    licenses_path = run("scan-licenses", f"{data_dir}/documents.parquet")
    assert_rows_equal(
        spark.read.parquet(licenses_path).select("doc_id", "license_id"), [(1, "MIT")]
    )
    components_path = run(
        "group-vectors", f"{data_dir}/embeddings.parquet", "--min-cosine", 0.9
    )
    assert_rows_equal(
        spark.read.parquet(components_path).select("vec_id", "component_id"),
        [(1, 1), (2, 1)],
    )
