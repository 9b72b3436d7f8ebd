import pytest

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.corpora import generate_text, with_colliding_columns, write_corpus
from tillbook.llm.queries import read_corpus_table
from tillbook.llm.tables import store

PASSAGE = generate_text(1001, 60)
ITEM = generate_text(1002, 20)
# "grumblewort" is a made-up placeholder for a toxic term.
TOXIC_DOCS = {
    n: f"{generate_text(n, 60)} grumblewort grumblewort" for n in range(100, 120)
}
CLEAN_DOCS = {n: generate_text(n, 70) for n in range(60)} | {
    60: f"{generate_text(60, 70)} {PASSAGE}",
    61: None,
    62: generate_text(62, 20_000),
    None: generate_text(63, 70),
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: f"{CLEAN_DOCS[62]} and more", 202: " "}
REPEATED_PASSAGE_DOCS = {300: f"{PASSAGE}\n{generate_text(300, 70)}"}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 70)} {ITEM}"}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rows = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | REPEATED_PASSAGE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        (1, CLEAN_DOCS[1]),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[(n, text, None, "web", len(text or "")) for n, text in rows],
        labels=[(n, 1, int(n in TOXIC_DOCS)) for n in (*range(50), *range(100, 115))],
        benchmark=[(0, ITEM)],
    )


def test_each_stage_removes_its_target_content(spark, planted):
    trimmed_docs = {300: generate_text(300, 70)}
    expected_by_stage = [
        [
            *(
                CLEAN_DOCS | DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS
            ).items(),
            (1, CLEAN_DOCS[1]),
        ],
        (CLEAN_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS).items(),
        (CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS).items(),
        (CLEAN_DOCS | trimmed_docs).items(),
    ]
    docs = with_colliding_columns(read_corpus_table(spark, planted, "documents"))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_docs in zip(
        filter_stages, expected_by_stage, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, planted), name)
        assert docs.dtypes == input_dtypes
        expected = [(n, text, len(text or "")) for n, text in expected_docs]
        assert_rows_equal(docs.select("doc_id", "text", "n_chars"), expected)
    chunks = pack_stage(spark, docs, planted)
    assert_rows_equal(
        chunks.filter("start = 0").select("doc_id"), zip(CLEAN_DOCS | trimmed_docs)
    )
    assert_rows_equal(corpus_pipeline.run(spark, planted), chunks)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
