"""Data profiling and schema drift reporting for tables and delivered files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillbook.functions.numbers import coalesce_zero
from tillbook.functions.text import named, strip
from tillbook.operators.columns import drop_metadata, normalize_column_name
from tillbook.scaling.joins import union_all
from tillbook.sources.deliveries import EXTRA_FIELDS, Feed


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each raw string column: null, blank, padded and distinct counts, and the mode.

    A single scan computes value counts for all columns, from which every metric is derived.
    """
    source_data = drop_metadata(raw)
    value, frequency = F.col("value"), F.col("count")
    unpivoted = source_data.unpivot([], None, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Ensure every column gets an output row, even if the table is empty.
    column_names = raw.sparkSession.range(1).select(
        F.explode(F.lit(source_data.columns)).alias("column_name")
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, frequency)))

    stripped = strip(value)
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rank"), value))
    )
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            coalesce_zero(F.sum(frequency)).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(stripped == "").alias("blank_count"),
            count_rows_where((stripped != "") & (stripped != value)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce_zero(-most_frequent["rank"]).alias("top_count"),
        )
    )


def column_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, null count and total string length per column.

    Used to verify that a copy has no data loss or truncation.
    """

    def build_column_metrics(field: StructField) -> Column:
        column = named(field.name)
        is_string = isinstance(field.dataType, StringType)
        total_length = (
            coalesce_zero(F.sum(F.length(column)))
            if is_string
            else F.lit(None).cast("long")
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            total_length.alias("total_length"),
        )

    return union_all(
        table.agg(
            F.array(*map(build_column_metrics, table.schema)).alias("measures")
        ).select(F.lit(name).alias("table_name"), F.inline("measures"))
        for name, table in tables.items()
    )


def column_spellings(parsed: DataFrame, feed: Feed) -> DataFrame:
    """List each raw column name in a feed's accepted files, its normalized name and file count."""
    return (
        parsed.select(
            F.lit(feed.dataset).alias("dataset"), F.explode("columns").alias("spelling")
        )
        .groupBy("dataset", "spelling")
        .agg(F.count("*").alias("file_count"))
        .withColumn("column_name", normalize_column_name(F.col("spelling")))
    )


def schema_drift(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Report name variants, usage and delivery time range per column of a feed's accepted files.

    `parsed` is the output of `parse_deliveries`. Files and records are first grouped by the few
    distinct column lists they declare or populate, so names are normalized only once per list.
    """
    is_file = F.col("columns").isNotNull()
    required_fields = F.map_from_arrays(
        F.lit(list(feed.required)), F.array(*feed.required)
    )
    populated_columns = F.map_keys(
        F.map_filter(F.map_concat(required_fields, EXTRA_FIELDS), lambda _, v: v != "")
    )
    schema_columns = (
        parsed.groupBy(F.coalesce("columns", populated_columns).alias("spellings"))
        .agg(
            F.count_if(is_file).alias("files"),
            F.count("record_index").alias("records"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
        )
        .withColumn(
            "names",
            F.transform("spellings", lambda raw_name: normalize_column_name(raw_name)),
        )
        .select("*", F.posexplode("names").alias("index", "column_name"))
        .filter(F.col("column_name").isNotNull())
    )
    # Count a column once per list, even if several raw names normalize to it.
    is_first_occurrence = (
        F.array_position("names", F.col("column_name")) == F.col("index") + 1
    )
    return schema_columns.groupBy(
        F.lit(feed.dataset).alias("dataset"), "column_name"
    ).agg(
        F.col("column_name").isin(*feed.required).alias("is_required"),
        F.count_distinct(F.col("spellings")[F.col("index")]).alias("spellings"),
        F.sum(F.when(is_first_occurrence, F.col("files"))).alias("file_count"),
        F.sum(F.when(is_first_occurrence, F.col("records"))).alias("filled_records"),
        F.min("first_delivered").alias("first_delivered"),
        F.max("last_delivered").alias("last_delivered"),
    )
