"""Helpers for materializing an operator's intermediate results and joining them to its input."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import CHUNK_BYTES
from tillbook.scaling.components import connected_components
from tillbook.scaling.joins import skew_join
from tillbook.session import session_settings
from tillbook.storage.scratch import materialize

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Tasks process small chunks, so larger batches only waste memory in the JVM and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(rows: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Materialize `rows` to shared storage to survive executor loss, and clean up shuffle files."""
    with session_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows, purpose, lasting=lasting)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def doc_key() -> Column:
    """Return a hash of id and text that distinguishes documents with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def doc_identity(key_col: str | None = None) -> Column:
    """Return a struct of the id and `doc_key`, read from `key_col` if given or else computed.

    Hash collisions are expected across billions of documents, so always join results back on this
    composite key, never on `doc_key` alone.
    """
    key = F.col(key_col) if key_col else doc_key()
    return F.struct(F.col("doc_id").cast("long").alias("id"), key.alias("key"))


def unique_column_name(*tables: DataFrame) -> str:
    """Return a column name that does not exist in any of the tables."""
    return "_" * max(len(name) for df in tables for name in df.columns) + "new"


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(rows)
    rows = rows.withColumn(struct_col, fields)
    field_names = rows.schema[struct_col].dataType.names
    return rows.withColumns(
        {name: F.col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def join_lookup(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join `lookup_df` on `key`, matched null-safely to its first column, a unique key.

    Unmatched rows get `defaults` or nulls. Temporary column names never collide with `rows`.
    """
    struct_col = unique_column_name(rows, lookup_df)
    lookup_key, *value_cols = lookup_df.columns
    lookup_df = lookup_df.select(
        F.col(lookup_key).alias(f"{struct_col}_key"),
        F.struct(*value_cols).alias(struct_col),
    )
    joined_df = rows.join(lookup_df, key.eqNullSafe(F.col(f"{struct_col}_key")), "left")
    new_cols = {name: F.col(struct_col)[name] for name in value_cols}
    new_cols |= {
        name: F.coalesce(new_cols[name], value)
        for name, value in (defaults or {}).items()
    }
    return joined_df.withColumns(new_cols).drop(struct_col, f"{struct_col}_key")


def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in each node's connected component.

    `nodes` has columns (node, first_id), and `links` is an edge list with columns (a, b).
    """
    components_df = connected_components(links).join(
        nodes.select("node", "first_id"), "node"
    )
    components_df = store(components_df, "components")
    min_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = skew_join(components_df, min_ids_df, "component").select(
        "node", "component_id"
    )
    component_id = F.coalesce("component_id", "first_id")
    return nodes.join(labels_df, "node", "left").withColumn(
        "component_id", component_id
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text` and labels for up to `max_examples` labelled ids, sampled by id hash.

    `labels` has `doc_id` and 0/1 label columns. Rows containing nulls are dropped, and conflicting
    labels for an id resolve to 1. The `draw` column holds the sampling hash. `max_examples` also
    bounds the broadcast size.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    sampled_df = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(*(F.max(F.col(name).cast("int")).alias(name) for name in label_cols))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_df), "doc_id")
        .drop("doc_id")
    )
