import re

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import query_duckdb, write_corpus
from tests.plans import recorded_plans
from tillbook.llm import queries, statements

REFERENCE_SQL_BY_QUERY = {
    queries.substring_dedup: statements.SUBSTRING_DEDUP_SQL,
    queries.warc_capture_histories: statements.ARCHIVED_PAYLOADS_SQL,
    queries.benchmark_decontamination: statements.BENCHMARK_HITS_SQL,
    queries.embedding_dedup: statements.VECTOR_GROUPS_SQL,
}
JVM_ONLY_QUERIES = (
    queries.license_scan,
    queries.rendezvous_shards,
    queries.benchmark_decontamination,
)
OTHER_QUERIES = (
    queries.simhash_dedup,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.hilbert_packing,
)


@pytest.mark.parametrize(
    "query", dict.fromkeys([*REFERENCE_SQL_BY_QUERY, *JVM_ONLY_QUERIES, *OTHER_QUERIES])
)
def test_results_and_plans_on_populated_and_empty_tables(
    spark, small_corpus, tmp_path, query
):
    with recorded_plans(spark) as plans:
        result = query(spark, small_corpus).checkpoint()
    assert not result.isEmpty()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    assert (query in JVM_ONLY_QUERIES) != bool(
        re.search("Python|Pandas|Arrow", "".join(plans))
    )
    if query in REFERENCE_SQL_BY_QUERY:
        columns, rows = query_duckdb(small_corpus, REFERENCE_SQL_BY_QUERY[query])
        assert result.columns[: len(columns)] == columns
        assert_rows_equal(result.select(columns), rows)

    empty_result = query(spark, write_corpus(tmp_path))
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []
