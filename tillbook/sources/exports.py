"""Read bulk exports with a uniform schema using Spark's built-in CSV and XML sources.

Unlike deliveries, these files are streamed rather than held in memory, so they can be of any
size. A missing path, a missing required column or malformed XML raises an error.

Each file is read by one task unless the caller declares the files `splittable`, meaning that no
CSV field contains a line break, and </order> appears at the end of every XML record and nowhere
else. Even a single large file is then read by many tasks.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.dates import timestamp_literal
from tillbook.functions.text import named
from tillbook.scaling.joins import skew_join
from tillbook.sources.deliveries import (
    CUSTOMER_FEED,
    ORDER_FEED,
    Feed,
    list_empty_files,
)
from tillbook.storage.scratch import checkpoint, materialize

_RECORD_END = "</order>"
# Skips comments and anything else before a record's start tag, and captures the rest.
_RECORD_START_PATTERN = r"(?s)^(?:<!--.*?-->|(?!<order[\s>]).)*+(.*)"
# Captures the tags inside a record, skipping the record's own tag, comments and CDATA.
_FIELD_TAG_PATTERN = r"(?s)^<order|<!--.*?-->|<!\[CDATA\[.*?]]>|<([^\s/>?]+)"
# Matches the declarations, comments and whitespace allowed before and after the root element.
_XML_MISC_PATTERN = r"(?:<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>|[\s\uFEFF])*+"
_ROOT_START_PATTERN = rf"(?s)^{_XML_MISC_PATTERN}<([^\s/>]+)"
_ROOT_END_PATTERN = rf"(?s)</([^\s>]+)\s*>{_XML_MISC_PATTERN}\z"
_EMPTY_ROOT_PATTERN = rf"{_ROOT_START_PATTERN}[^>]*/>{_XML_MISC_PATTERN}\z"
_XML_OPTIONS = {
    "inferSchema": "false",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "nullValue": "",
    "mode": "FAILFAST",
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


class IncompleteExportError(ValueError):
    """Raised when an XML file is empty or truncated before its root element closes."""


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Validate that `df` has all required columns (case-sensitive) and return it."""
    if missing := sorted(set(required).difference(df.columns)):
        raise MissingColumnsError(f"The source lacks the columns {', '.join(missing)}")
    return df


def scan_csv(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Read CSV files that share a header as strings. Empty fields are empty strings, not null."""
    options = {
        "header": True,
        "escape": '"',
        "multiLine": not splittable,
        "enforceSchema": False,
    }
    df = spark.read.csv(path, **options)
    return df.select(
        *(F.coalesce(named(name), F.lit("")).alias(name) for name in df.columns)
    )


def scan_xml(
    spark: SparkSession,
    path: str,
    splittable: bool = False,
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Read XML files as one row of strings per `order`. Empty or missing tags are null.

    Spark's XML source silently accepts a file truncated between two records, so a first pass
    checks that each file closes its root element. Passing `tags` skips schema inference.
    """
    if empty_file := list_empty_files(spark, path).first():
        raise IncompleteExportError(f"{empty_file.file_name} is empty")
    # Unlike the XML source, Spark's text source can split a file at any delimiter.
    chunks_df = spark.read.text(path, lineSep=_RECORD_END)
    record_xml = (
        F.regexp_extract("value", _RECORD_START_PATTERN, 1) if splittable else F.lit("")
    )
    file_info_df = checkpoint(_inspect_files(chunks_df, record_xml))
    if truncated_file := file_info_df.filter(~F.col("is_whole")).first():
        raise IncompleteExportError(f"{truncated_file.file} ends before its root does")
    if not splittable:
        return _scan_whole_files(spark, path, tags)
    if tags is None:
        tag_rows = file_info_df.select(F.explode("tags")).distinct().collect()
        tags = sorted(tag for (tag,) in tag_rows if tag)
    fields = F.from_xml(
        F.concat(record_xml, F.lit(_RECORD_END)),
        _build_string_schema(tags),
        _XML_OPTIONS,
    )
    return (
        chunks_df.filter(record_xml != "")
        .select(fields.alias("fields"))
        .select("fields.*")
    )


def _scan_whole_files(
    spark: SparkSession, path: str, tags: Sequence[str] | None
) -> DataFrame:
    options = {**_XML_OPTIONS, "rowTag": "order"}
    if tags is None:
        tags = spark.read.options(**options).xml(path).drop("_VALUE").columns
    return spark.read.options(**options).schema(_build_string_schema(tags)).xml(path)


def _inspect_files(chunks_df: DataFrame, record_xml: Column) -> DataFrame:
    """Return each file's `tags` and whether its last chunk closes the root and opens no record.

    Only a file's first and last chunks are searched for the root element. The tags of the first
    record read are included for every file, so that only additional tags need to be exploded.
    """
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    tags = F.regexp_extract_all(record_xml, F.lit(_FIELD_TAG_PATTERN))
    baseline_tags = F.lit(
        [
            tag
            for (record_tags,) in chunks_df.select(tags).take(1)
            for tag in set(record_tags)
        ]
    )
    baseline_tags = baseline_tags.cast("array<string>")
    positioned_df = chunks_df.select(
        F.col("_metadata.file_path").alias("file"), position.alias("place"), "value"
    )
    exploded_df = positioned_df.withColumn(
        "tag", F.explode_outer(F.array_except(tags, baseline_tags))
    )
    per_file_df = exploded_df.groupBy("file").agg(
        F.array_union(F.collect_set("tag"), baseline_tags).alias("tags"),
        F.min_by("value", "place").alias("first_value"),
        F.max_by("value", "place").alias("value"),
    )
    opening_tag = F.regexp_extract("first_value", _ROOT_START_PATTERN, 1)
    closing_tag = F.concat(
        *(
            F.regexp_extract("value", pattern, 1)
            for pattern in (_ROOT_END_PATTERN, _EMPTY_ROOT_PATTERN)
        )
    )
    is_complete = opening_tag.eqNullSafe(
        F.when(record_xml == "", F.nullif(closing_tag, F.lit("")))
    )
    return per_file_df.select("file", "tags", is_complete.alias("is_whole"))


def _build_string_schema(tags: Sequence[str]) -> StructType:
    """Build an all-string schema. A repeated tag, otherwise inferred as an array, keeps its last value."""
    return StructType([StructField(tag, StringType()) for tag in tags])


def with_lineage(df: DataFrame, index_column: str, run_time: datetime) -> DataFrame:
    """Add each scanned record's source file, zero-based index in that file, and ingestion time.

    Each file split is read in order by one task, so ids assigned during the scan are sequential
    within it. Offsetting by the row counts of earlier splits gives indexes without sorting the file.
    """
    split_key = F.struct("_metadata.file_path", "_metadata.file_block_start")
    with_ids_df = df.select(
        "*",
        split_key.alias("_split"),
        F.monotonically_increasing_id().alias("_scan_id"),
    )
    with_ids_df = materialize(with_ids_df, "scan", compression="zstd")
    file_window = Window.partitionBy("_split.file_path").orderBy(
        "_split.file_block_start"
    )
    preceding_count = F.sum("records").over(file_window) - F.col("records")
    offsets_df = (
        with_ids_df.groupBy("_split")
        .agg(F.count("*").alias("records"), F.min("_scan_id").alias("first_id"))
        .select("_split", (preceding_count - F.col("first_id")).alias("_shift"))
    )
    lineage_cols = {
        "_source_file": F.col("_split.file_path"),
        index_column: F.col("_scan_id") + F.col("_shift"),
        "_ingestion_timestamp": timestamp_literal(run_time),
    }
    indexed_df = skew_join(
        with_ids_df, materialize(offsets_df, "splits"), "_split"
    ).withColumns(lineage_cols)
    return indexed_df.drop("_split", "_scan_id", "_shift")


def load_customer_export(
    spark: SparkSession, path: str, run_time: datetime, splittable: bool = False
) -> DataFrame:
    """Load a CSV export of customers as bronze rows."""
    return _to_bronze(scan_csv(spark, path, splittable), CUSTOMER_FEED, run_time)


def load_order_export(
    spark: SparkSession, path: str, run_time: datetime, splittable: bool = False
) -> DataFrame:
    """Load an XML export of order lines as bronze rows."""
    return _to_bronze(scan_xml(spark, path, splittable), ORDER_FEED, run_time)


def _to_bronze(df: DataFrame, feed: Feed, run_time: datetime) -> DataFrame:
    return with_lineage(require_columns(df, feed.required), feed.index_column, run_time)
