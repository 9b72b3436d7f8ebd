"""64-bit keys can collide across billions of documents. These tests force all keys to collide."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import TABLE_SCHEMAS, make_df, generate_text
from tillbook.llm import decontamination, phrase_index, simhash, substring_dedup, tables


@pytest.fixture(autouse=True)
def colliding_keys(monkeypatch):
    for module in (tables, decontamination, phrase_index, simhash, substring_dedup):
        monkeypatch.setattr(
            module, "doc_key", lambda: F.lit(7).cast("long"), raising=False
        )


def test_substring_dedup_only_modifies_documents_with_repeated_passages(spark):
    passage = generate_text(1, 80)
    prefix = generate_text(2, 200)
    suffix = generate_text(3, 30)
    rows = [
        (1, f"{passage} {generate_text(4, 40)}"),
        (3, "short"),
        (4, generate_text(5, 300)),
        (None, "nameless"),
    ]
    docs = make_df(spark, [*rows, (2, f"{prefix} {passage} {suffix}")])
    assert_rows_equal(
        substring_dedup.cut_repeats(docs), [*rows, (2, f"{prefix} {suffix}")]
    )


def test_simhash_dedup_keeps_one_document_per_cluster(spark):
    rows = [
        (1, generate_text(1, 60)),
        (2, generate_text(2, 60)),
        (None, generate_text(3, 60)),
    ]
    docs = make_df(spark, [*rows, rows[2], (3, rows[0][1])])
    assert_rows_equal(simhash.drop_near_duplicates(docs), rows)


def test_decontamination_only_flags_documents_containing_benchmark_text(spark):
    benchmark = make_df(spark, [(9, "red green blue")], TABLE_SCHEMAS["benchmark"])
    clean_rows = [(2, "so red"), (3, "so not green blue")]
    docs = make_df(
        spark, [(1, "so red green blue"), *clean_rows, (None, "red green blue " * 2)]
    )
    marked_df = decontamination.mark_contamination(docs, benchmark)
    assert_rows_equal(
        marked_df.select("doc_id", "n_hit"), [(1, 3), (2, 0), (3, 0), (None, 6)]
    )
    assert_rows_equal(decontamination.drop_contaminated(docs, benchmark), clean_rows)
