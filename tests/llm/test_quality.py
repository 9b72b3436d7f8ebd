import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    with_colliding_columns,
    write_corpus,
)
from tillbook.llm import quality, queries
from tillbook.llm.additive_model import BoostingConfig, fit_additive_model
from tillbook.llm.tables import sample_labelled_docs
from tillbook.llm.text_features import FEATURES, extract_features


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_features_are_independent_of_other_texts_in_batch():
    text = "A b c.\n\n A b c.\n12345 é#"
    features = extract_features(pa.array([text]))[0]
    empty_features = extract_features(pa.array([""]))[0]
    assert not empty_features.any()
    assert (
        extract_features(pa.array(["A b", "", text, "A b c.\n"]))[2] == features
    ).all()
    expected = {
        "upper_byte_share": 2 / 25,
        "digit_byte_share": 5 / 25,
        "symbol_byte_share": 1 / 25,
        "non_ascii_byte_share": 2 / 25,
        "words": 8,
        "mean_word_bytes": 2,
        "short_word_share": 7 / 8,
        "top_word_share": 2 / 8,
        "repeated_word_share": 3 / 8,
        "repeated_trigram_share": 1 / 6,
        "words_per_line": 8 / 3,
        "repeated_line_share": 1 / 3,
        "sentence_line_share": 2 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_feature_interaction_is_learned_only_with_pairwise_term():
    features = np.random.default_rng(0).standard_normal((6000, 5))
    labels = (
        (features[:, 1] * features[:, 3] > 0) & (np.abs(features[:, 0]) < 2)
    ).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[4000:]) >= 0.5) == labels[4000:])

    additive_model, pairwise_model = (
        fit_additive_model(
            features[:4000], labels[:4000], BoostingConfig(pairs=num_pairs)
        )
        for num_pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        compute_accuracy(additive_model) < 0.65
        and compute_accuracy(pairwise_model) > 0.95
    )


def test_per_class_recall_is_high_on_held_out_documents(spark, large_corpus):
    labels = pq.read_table(f"{large_corpus}/labels.parquet").to_pandas()
    scored_pdf = queries.quality_scores(spark, large_corpus).toPandas()
    assert (scored_pdf.held_out == scored_pdf.doc_id.map(is_held_out)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels)
    assert (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
        > 0.95
    ).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    texts = [generate_text(n, 60) if n % 2 else "BUY!! " * n for n in range(80)]

    def compute_scores(flip_held_out):
        labels = [(n, n % 2 ^ (flip_held_out and is_held_out(n))) for n in range(80)]
        tables = {"documents": enumerate(texts), "labels": labels}
        return queries.quality_scores(
            spark, write_corpus(tmp_path_factory.mktemp("q"), **tables)
        )

    assert_rows_equal(
        compute_scores(flip_held_out=True), compute_scores(flip_held_out=False)
    )


def test_sample_is_bounded_and_handles_duplicate_and_null_labels(spark):
    docs = make_df(spark, [(n, str(n)) for n in range(50)])
    labels = [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0)]
    schema = "doc_id long, quality int"
    sample = sample_labelled_docs(docs, make_df(spark, labels, schema), 9)
    assert_rows_equal(sample.drop("draw"), [("1", 1), ("3", 0)])
    assert (
        sample_labelled_docs(
            docs, make_df(spark, [(n, 1) for n in range(50)], schema), 9
        ).count()
        == 9
    )


@pytest.mark.parametrize("labels", [[], [(3, 1)], [(0, 0), (1, 0), (4, 1), (5, 1)]])
def test_all_edge_case_rows_are_scored(spark, labels):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, generate_text(1, 400_000))]
    docs = with_colliding_columns(make_df(spark, rows))
    model = quality.fit_quality_model(
        docs, make_df(spark, labels, "doc_id long, quality int")
    )
    scored_df = quality.score_quality(docs, model)
    assert_colliding_columns_preserved(scored_df)
    scored_rows = rows_of(scored_df.select("doc_id", "score"))
    assert len(scored_rows) == len(rows) and all(
        0 < score < 1 for _, score in scored_rows
    )
    assert dict(scored_rows)[0] == dict(scored_rows)[1]
