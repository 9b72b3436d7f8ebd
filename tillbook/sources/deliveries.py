"""Parse delivered files, one per row, into bronze records and a per-file ingestion report."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.dates import timestamp_literal
from tillbook.schema import (
    CUSTOMER_FIELDS,
    DELIVERED_FILES_SCHEMA,
    ORDER_FIELDS,
    string_columns_ddl,
)
from tillbook.sources import records
from tillbook.storage import files

# Pickle the record parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(records)

EXTRA_FIELDS = "extra_fields"


@dataclass(frozen=True)
class Feed:
    """A type of delivered file: its parser, required columns and record index column."""

    dataset: str
    split: records.Splitter
    required: tuple[str, ...]
    index_column: str


CUSTOMER_FEED = Feed("customers", records.split_csv, CUSTOMER_FIELDS, "_record_index")
ORDER_FEED = Feed("orders", records.split_xml, ORDER_FIELDS, "_xml_order_index")


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as rows of (file_name, delivered_at, file_text).

    Raises if the path does not exist.
    """
    non_empty_files = to_deliveries(spark.read.format("binaryFile").load(path))
    return non_empty_files.unionByName(list_empty_files(spark, path))


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the zero-byte files at a path as deliveries. Spark lists them but never scans them."""
    binary_files = spark.read.format("binaryFile").load(path)
    listed_uris = spark.createDataFrame(
        pa.table({"uri": pa.array(binary_files.inputFiles(), pa.string())})
    )
    # Normalize URIs without a host: the listing returns file:///a, but the scan returns file:/a.
    listed_uris = listed_uris.select(F.regexp_replace("uri", ":///", ":/"))
    skipped_uris = listed_uris.subtract(
        binary_files.select("_metadata.file_path")
    ).collect()
    names = [unquote(uri) for (uri,) in skipped_uris]
    columns = (
        names,
        [files.get_modification_time(spark, name) for name in names],
        [""] * len(names),
    )
    schema = to_arrow_schema(StructType.fromDDL(DELIVERED_FILES_SCHEMA))
    return spark.createDataFrame(pa.table(list(columns), schema=schema))


def to_deliveries(binary_files: DataFrame) -> DataFrame:
    """Convert batch or streaming rows from Spark's binaryFile source to the deliveries schema."""
    return binary_files.select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def parse_deliveries(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Parse each file once into a status row and, if the file is accepted, one row per record.

    Status rows have a `status` and record rows have a `record_index`; select them with
    `file_verdicts` and `build_bronze_records`. Files are parsed independently and in parallel.
    """
    schema = StructType.fromDDL(
        "file_name string, delivered_micros bigint, "
        "status string, missing_columns string, problem string, columns array<string>, "
        f"record_index bigint, {string_columns_ddl(feed.required)}, extra map<string,string>"
    )
    parse = partial(
        records.parse_batches,
        split=feed.split,
        required=feed.required,
        schema=to_arrow_schema(schema),
    )
    contents_df = deliveries.select(
        "file_name", F.unix_micros("delivered_at"), F.col("file_text").cast("binary")
    )
    return (
        _ensure_min_partitions(contents_df)
        .mapInArrow(parse, schema)
        .withColumn("delivered_at", F.timestamp_micros("delivered_micros"))
        .withColumnRenamed("extra", EXTRA_FIELDS)
        .drop("delivered_micros")
    )


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if needed: markup compresses so well that a scan can yield too few splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, "file_name")


def build_bronze_records(
    parsed: DataFrame, feed: Feed, run_time: datetime | None = None
) -> DataFrame:
    """Return the records of accepted files as raw strings with lineage columns.

    Additional columns are kept under their original names in the `extra_fields` map, because names
    that differ only in case cannot be columns of the same table. If `run_time` is not given, the
    ingestion timestamp is the file's delivery time.
    """
    ingested_at: Column = (
        timestamp_literal(run_time) if run_time else F.col("delivered_at")
    )
    return parsed.where(F.col("record_index").isNotNull()).select(
        F.col("file_name").alias("_source_file"),
        F.col("record_index").alias(feed.index_column),
        *feed.required,
        ingested_at.alias("_ingestion_timestamp"),
        EXTRA_FIELDS,
    )


def file_verdicts(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its load status and rejection reason, if any."""
    return parsed.where(F.col("status").isNotNull()).select(
        F.lit(feed.dataset).alias("dataset"),
        "file_name",
        "delivered_at",
        "status",
        "missing_columns",
        "problem",
    )


def build_file_report(status_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Add `records_ingested`, each file's row count in bronze, to the file statuses."""
    counts = bronze_df.groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count("*").alias("records_ingested")
    )
    return status_df.join(counts, "file_name", "left").fillna(0, ["records_ingested"])
