import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    assert_colliding_columns_preserved,
    make_df,
    generate_text,
    with_colliding_columns,
)
from tillbook.llm import phrase_index
from tillbook.llm.decontamination import drop_contaminated, mark_contamination


def words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in range(len(doc_words) - ngram_size + 1):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_hits_match_brute_force(spark, many_partitions, monkeypatch, may_broadcast):
    if not may_broadcast:
        monkeypatch.setattr(phrase_index, "broadcast_if_few", lambda df: df)
    rng = random.Random(5)
    items = [(n, generate_text(n, 30)) for n in range(12)]
    items += [
        (20, items[0][1]),
        (21, "two, words"),
        (22, "ÉCOLE"),
        (23, "école"),
        (24, "la " * 12),
    ]
    items += [
        (25, None),
        (26, "?!"),
        (None, "ONE"),
        items[1],
        (2, generate_text(99, 11)),
    ]
    rows = []
    for doc_id in range(60):
        excerpt = rng.choice(items[:12])[1].split()[rng.randrange(15) :][
            : rng.randint(8, 14)
        ]
        excerpt = (
            rng.choice((" ", " -- ", "_\n"))
            .join(excerpt)
            .replace("k", rng.choice("kK"))
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(100 + doc_id, doc_id % 5)} {excerpt} {generate_text(doc_id + 200, 3)}",
            )
        )
    rows += enumerate(
        [*EDGE_CASE_TEXTS, "La " * 500, f"{generate_text(50, 30_000)} {items[-1][1]}"],
        100,
    )
    rows += [rows[0], (rows[1][0], "clean"), (None, items[3][1]), (None, "clean")]
    marked_df = mark_contamination(
        with_colliding_columns(make_df(spark, rows)),
        make_df(spark, items, TABLE_SCHEMAS["benchmark"]),
    )
    assert_colliding_columns_preserved(marked_df)
    assert_rows_equal(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows],
    )


def test_index_supports_phrase_and_proximity_search(spark):
    rng = random.Random(6)
    rows = [
        (n, " ".join(rng.choices("abcdef", k=rng.randint(0, 25)))) for n in range(40)
    ]
    phrases = {" ".join(rng.choices("abcdefg", k=rng.randint(1, 5))) for _ in range(25)}
    docs = make_df(spark, rows)
    index = phrase_index.build_index(docs)
    assert index.count() == sum(len(words(text)) for _, text in rows)
    phrases_df = make_df(spark, enumerate([*phrases, "", None]))
    phrases_df = phrases_df.select(
        phrase_index.tokenize_words(F.col("text")).alias("words")
    )
    for slop, num_posting_lists in ((0, 1), (2, 2)):
        expected = [
            (doc_id, phrase, start)
            for doc_id, doc_words in ((doc_id, words(text)) for doc_id, text in rows)
            for phrase in map(words, phrases)
            for start in range(len(doc_words))
            if doc_words[start] == phrase[0]
            and all(
                w in doc_words[max(i - slop, 0) : i + slop + 1]
                for i, w in enumerate(phrase, start)
            )
        ]
        result = phrase_index.find_phrases(
            index, docs, phrases_df, slop, num_posting_lists
        )
        assert_rows_equal(result.select("doc_id", "words", "start"), expected)


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, "so the Secret answer"),
        (1, "clean"),
        (2, None),
        (None, "clean"),
        (1, "clean"),
    ]
    benchmark = make_df(spark, [(0, "the secret")], TABLE_SCHEMAS["benchmark"])
    clean_df = drop_contaminated(
        with_colliding_columns(make_df(spark, rows)), benchmark
    )
    assert_colliding_columns_preserved(clean_df)
    assert_rows_equal(clean_df.select("doc_id", "text"), rows[1:])


def test_tokenize_words_splits_on_all_separators_without_regex(spark):
    texts = [
        *(f"{chr(code)}Ab{chr(code) * 2}cD" for code in range(256)),
        "",
        "  ",
        "İK 🌼",
    ]
    text_col = F.col("text")
    tokenized_df = make_df(spark, enumerate(texts)).select(
        "doc_id",
        phrase_index.tokenize_words(text_col),
        phrase_index.word_count(text_col),
    )
    assert_rows_equal(
        tokenized_df,
        [(n, words(text), len(words(text))) for n, text in enumerate(texts)],
    )
    assert "regexp" not in tokenized_df._jdf.queryExecution().analyzed().toString()
