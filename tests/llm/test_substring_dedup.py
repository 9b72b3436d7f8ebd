import random

import pytest

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    with_colliding_columns,
)
from tillbook.llm.substring_dedup import (
    cut_repeats,
    doubling_lengths,
    remove_duplicate_substrings,
)


def words(text):
    return tuple((text or "").encode().split())


def brute_force_dedup(rows, window):
    """Yield (doc_id, word count, removed word count, remaining words) for each row."""
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        tokens = words(text)
        for start in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(tokens[start : start + window], doc_id)
    for doc_id, text in rows:
        tokens, removed = words(text), set()
        for start in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tokens[start : start + window]] < doc_id
            ):
                removed.update(range(start, start + window))
        yield doc_id, len(tokens), len(removed), tuple(
            w for i, w in enumerate(tokens) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window=50, levels=3):
    result = remove_duplicate_substrings(make_df(spark, rows), window, levels)
    actual = rows_of(result.select("doc_id", "n_words", "n_removed", "text"))
    assert sorted(((*row[:3], words(row[3])) for row in actual), key=repr) == sorted(
        brute_force_dedup(rows, window), key=repr
    )


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(50) == [1, 2, 4, 7, 13, 25, 50]
    assert doubling_lengths(8) == [1, 2, 4, 8]


def test_overlapping_and_edge_case_documents_match_brute_force(spark, many_partitions):
    rng = random.Random(1)
    word_pool = generate_text(0, 600).split()
    rows = []
    for doc_id in rng.sample(range(-50, 500), 120):
        starts = rng.sample(range(600), 3)
        parts = [
            " ".join(word_pool[start : start + rng.choice((13, 25, 49, 50, 51, 90))])
            for start in starts
        ]
        rows.append(
            (
                doc_id,
                f" {generate_text(doc_id + 1000, rng.randint(0, 9))}\t".join(parts),
            )
        )
    long_text = generate_text(7, 60_000)
    rows += enumerate(
        [
            *EDGE_CASE_TEXTS,
            long_text,
            f"lead {long_text[200_000:]}",
            "la " * 200,
            "la " * 60,
        ],
        600,
    )
    rows += [
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, long_text[:900]),
        (None, generate_text(8, 70)),
    ]
    assert_matches_brute_force(spark, [*rows, (700, generate_text(8, 70))])


@pytest.mark.parametrize(("window", "levels"), [(2, 2), (11, 5)])
def test_two_word_vocabulary_matches_brute_force(spark, window, levels):
    rng = random.Random(window)
    texts = (
        " ".join(rng.choices("ab", k=rng.randint(0, 4 * window))) for _ in range(60)
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), window, levels)


def test_dedup_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c d"),
        (2, "x\ny a  b\tc d z\n\nend b c d"),
        (3, " as  it\ncame "),
        (4, None),
    ]
    result = remove_duplicate_substrings(
        with_colliding_columns(make_df(spark, rows)), window=3
    )
    assert_colliding_columns_preserved(result)
    assert_rows_equal(
        result.select("doc_id", "text", "removed_spans"),
        [
            (*rows[0], []),
            (2, "x\ny z\n\nend", [(2, 6), (8, 11)]),
            (*rows[2], []),
            (4, None, []),
        ],
    )


def test_drops_only_fully_duplicated_documents(spark):
    rows = [(1, "a b c", 99), (2, "a b c", 5), (3, "a b c é", 7), (4, "", None)]
    docs = make_df(spark, rows, "doc_id long, text string, n_chars int")
    result = cut_repeats(
        with_colliding_columns(docs), window=3, length_column="n_chars"
    )
    assert result.dtypes == with_colliding_columns(docs).dtypes
    assert_rows_equal(result.select(docs.columns), [rows[0], (3, "é", 1), rows[3]])


def test_rejects_single_word_window(spark):
    with pytest.raises(ValueError, match="two words"):
        remove_duplicate_substrings(make_df(spark, []), window=1)
