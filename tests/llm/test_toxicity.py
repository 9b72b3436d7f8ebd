import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    with_colliding_columns,
)
from tillbook.llm import toxicity
from tillbook.llm.logistic import Sparse, fit_logistic, sigmoid
from tillbook.llm.queries import read_corpus_table

# Synthetic toxic terms, invented for these tests.
RUDE, MENACING = "Grumblewort!", "«SNÄRK»"


def to_sparse(matrix):
    return Sparse(*np.nonzero(matrix), matrix[np.nonzero(matrix)], matrix.shape)


def train_chain(spark, clean_texts, toxic_texts):
    labels = [
        (n, int(n >= len(clean_texts)))
        for n in range(len(clean_texts) + len(toxic_texts))
    ]
    docs = make_df(spark, enumerate([*clean_texts, *toxic_texts]))
    return toxicity.fit_chain(docs, make_df(spark, labels, "doc_id long, toxic int"))


def assert_only_clean_are_kept(spark, chain, clean_texts, toxic_texts):
    filtered_df = toxicity.drop_toxic(
        make_df(spark, enumerate([*clean_texts, *toxic_texts])), chain
    )
    assert_rows_equal(filtered_df.select("doc_id"), zip(range(len(clean_texts))))


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(1)
    category_flags = [(rng.random() < 0.2, rng.random() < 0.1) for _ in range(400)]
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {f'{RUDE} ' * 2 * rude}{f'{MENACING} ' * 2 * menacing}",
        )
        for n, (rude, menacing) in enumerate(category_flags)
    ]
    labels = [
        (n, int(rude), int(rude or menacing))
        for n, (rude, menacing) in enumerate(category_flags)
    ]
    # Long texts with a single mention of the toxic term are labelled clean.
    rows += [(n, f"{generate_text(n, 2000)} {RUDE}") for n in range(400, 410)]
    labels += [(n, 0, 0) for n in range(400, 410)]
    return toxicity.fit_chain(
        with_colliding_columns(
            make_df(spark, [*rows, rows[0], (None, RUDE), (500, None), (501, RUDE)])
        ),
        make_df(
            spark,
            [
                *labels,
                labels[0],
                (None, 1, 1),
                (500, 0, 0),
                (501, None, None),
                (999, 1, 1),
            ],
            "doc_id long, rude int, toxic int",
        ),
        categories=("rude", "menacing", "toxic"),
        seed_words={"menacing": ["snärk"]},
    )


def test_logistic_fit_converges_on_training_rows():
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((300, 12)) * (rng.random((300, 12)) < 0.3)
    labels = rng.random(300) < sigmoid(matrix @ np.arange(12))
    train_mask = np.arange(300) % 3 > 0
    weights = fit_logistic(to_sparse(matrix), labels, 0.5, train_mask)
    gradient = (
        matrix[train_mask].T
        @ (sigmoid(matrix[train_mask] @ weights) - labels[train_mask])
        + 0.5 * weights
    )
    assert np.abs(gradient).max() < 0.01


def test_chain_weights_upstream_classifier_by_how_well_it_generalises():
    labels = (np.random.default_rng(1).random(300) < 0.5).astype(int)
    targets = {"first": labels, "second": labels}
    config = toxicity.TrainingConfig()
    overfitted = toxicity.fit_category_models(to_sparse(np.eye(300)), targets, config)
    generalised = toxicity.fit_category_models(
        to_sparse(np.eye(2)[labels]), targets, config
    )
    assert abs(overfitted["second"][-1]) < 0.5 and generalised["second"][-1] > 2


def test_detects_each_category_anywhere_in_text(spark, chain):
    clean_text = generate_text(900, 40)
    texts = [
        clean_text,
        f"{clean_text} {RUDE.upper() * 2}",
        f"{MENACING * 2} {clean_text}",
    ]
    texts.append(f"{generate_text(901, 20_000)} {RUDE * 400}")
    scores = toxicity.score_toxicity(
        with_colliding_columns(make_df(spark, enumerate(texts))), chain
    )
    assert_colliding_columns_preserved(scores)
    assert_rows_equal(
        scores.select("doc_id", *(F.round(name) for name in chain.weights)),
        [(0, 0, 0, 0), (1, 1, 0, 1), (2, 0, 1, 1), (3, 1, 0, 1)],
    )


def test_prefix_of_toxic_term_does_not_affect_score(spark, chain):
    docs = make_df(
        spark, [(1, "they grumble and grumble"), (2, "they whistle and whistle")]
    )
    assert toxicity.score_toxicity(docs, chain).select("toxic").distinct().count() == 1


def test_keeps_edge_case_and_clean_rows(spark, chain):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "fine"),
        (9, f"{generate_text(5, 20_000)} {RUDE}"),
    ]
    docs = with_colliding_columns(
        make_df(spark, [*clean_rows, (3, RUDE * 3), (None, MENACING * 3)])
    )
    filtered_df = toxicity.drop_toxic(docs, chain)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_drops_nothing_without_toxic_training_examples(spark, labels):
    docs = make_df(spark, [(1, "plain"), (2, RUDE)])
    model = toxicity.fit_chain(docs, make_df(spark, labels, "doc_id long, toxic int"))
    assert toxicity.drop_toxic(docs, model).count() == 2


@pytest.mark.parametrize("changed_words", [0, 60])
def test_duplicates_of_long_text_do_not_mask_other_toxic_terms(spark, changed_words):
    # The long text, its near-duplicates and the toxic terms are all synthetic.
    toxic_terms = ["blarghoon", "fnordle", "quibnash"]
    duplicates = []
    for n in range(180):
        changed_positions = set(random.Random(n).sample(range(4000), changed_words))
        duplicates.append(
            " ".join(
                f"c{n}x{k}" if k in changed_positions else f"w{k}" for k in range(4000)
            )
        )
    other_toxic_texts = [
        f"{generate_text(n, 60)} {f'{toxic_terms[n % 3]} ' * 2}"
        for n in range(300, 360)
    ]
    model = train_chain(
        spark,
        [generate_text(n, 60) for n in range(300)],
        [*duplicates, *other_toxic_texts],
    )
    unseen_texts = [f"{generate_text(900, 60)} {word} {word}" for word in toxic_terms]
    assert_only_clean_are_kept(
        spark, model, [generate_text(901, 60), duplicates[0][:2000]], unseen_texts
    )
    assert not set(model.vocabulary) & set(duplicates[0].split())


def test_large_vocabulary_includes_every_predictive_term(spark):
    # Synthetic toxic terms, invented for this test.
    toxic_terms = [f"q{n:04}" for n in range(2400)]
    rng = random.Random(2)
    tokens = [
        word for _ in range(8) for word in rng.sample(toxic_terms, len(toxic_terms))
    ]
    toxic_texts = [" ".join(tokens[n : n + 40]) for n in range(0, len(tokens), 40)]
    model = train_chain(spark, [generate_text(n, 40) for n in range(2000)], toxic_texts)
    assert set(toxic_terms) <= set(model.vocabulary)
    unseen_texts = [
        " ".join(toxic_terms[n : n + 40]) for n in range(0, len(toxic_terms), 40)
    ]
    assert_only_clean_are_kept(spark, model, [generate_text(9000, 40)], unseen_texts)


def test_near_duplicates_with_different_labels_are_not_deduplicated(spark):
    clean_texts = [generate_text(n, 200) for n in range(20)]
    model = train_chain(
        spark, clean_texts, [f"{text} {RUDE * 3}" for text in clean_texts]
    )
    assert_only_clean_are_kept(
        spark, model, [generate_text(90, 200)], [f"{generate_text(90, 200)} {RUDE * 3}"]
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_corpus
):
    docs, labels = (
        read_corpus_table(spark, large_corpus, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = toxicity.fit_chain(docs, labels.where(~is_held_out))
    test_labels = labels.where(is_held_out).select(
        "doc_id", F.col("toxic").alias("label")
    )
    scored = (
        toxicity.score_toxicity(docs.join(test_labels, "doc_id"), model)
        .drop("text")
        .toPandas()
    )
    rejection_rate = (scored.toxic > toxicity.THRESHOLD).groupby(scored.label).mean()
    assert rejection_rate[1] > 0.9 and rejection_rate[0] < 0.01
