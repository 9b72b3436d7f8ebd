"""Helpers for building small test corpora. All texts, ids and addresses are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
TABLE_SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  ÉCOLE İstanbul ΟΔΟΣ straße\u00a0nbsp 中文 🙂 J\u030c \x00nul \x1funit\u2028line  ",
    "x" * 3000,
)
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    *(
        "doc_key",
        "node",
        "name",
        "start",
        "words",
        "term",
        "position",
        "row",
        "record",
        "found",
    ),
    *(
        "lines",
        "part",
        "digest",
        "draw",
        "features",
        "copies",
        "payload",
        "date",
        "space",
    ),
    *("_row", "_slice", "_other_key", "_place", "a.b"),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sa",
        "té",
        "vo",
        "zi",
        "the",
        "of",
        "an",
    )
    separators = (" ",) * 16 + (", ", ". ", ".\n")
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ).rstrip()


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES}
    )


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    table = result.toArrow()
    assert len(table) and len(set(table.column_names)) == len(table.column_names)
    assert all(
        set(table[name].to_pylist()) == {f"own {name}"}
        for name in COLLIDING_COLUMN_NAMES
    )


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all five tables as Parquet. Omitted tables are empty and short rows are null-padded."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
