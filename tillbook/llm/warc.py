"""Read and write WARC archives, deduplicating payloads with revisit records.

All I/O uses Spark's own reader and writer, so archives can be stored on any file system that Spark
supports, and a retried task does not leave duplicate files.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions.dates import timestamp_literal
from tillbook.llm.tables import join_lookup, store
from tillbook.llm.warc_records import (
    RESPONSE,
    compress_gzip_member,
    read_captures,
    write_record,
)
from tillbook.scaling.joins import skew_join
from tillbook.storage import files

MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 20_000
ARCHIVE_SUFFIX = ".warc.gz"

CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_RECORD_SCHEMA = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
_RECORDS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawl_time: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
    time_column: str | None = None,
) -> None:
    """Write one record per (page_id, url, html) row to archives in a new directory.

    Among pages with identical payloads of at least `min_revisit_bytes`, rows with the smallest ID
    become responses and the rest become revisits. Rows with a null ID are always responses. Null
    html is written as an empty payload, a null or empty URL as `about:blank`, and duplicate rows as
    duplicate records. The capture time has second precision and comes from `time_column`, falling
    back to `crawl_time`.
    """
    records = _build_record_metadata(pages, crawl_time, time_column)
    revisits = store(_find_revisits(records, min_revisit_bytes), "revisits")
    members = join_lookup(records, F.col("record_id"), revisits).mapInArrow(
        _encode_gzip_members, "value binary"
    )
    # The text writer passes bytes through, and its line separator restores each member's last byte.
    writer = members.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, "none", lineSep="\0"
    )
    for name in files.list_names(pages.sparkSession, output_dir):
        if name.endswith(".txt"):
            stem = f"{output_dir}/{name.removesuffix('.txt')}"
            files.rename(pages.sparkSession, f"{stem}.txt", f"{stem}{ARCHIVE_SUFFIX}")


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Load the archives at `path` as (path, content) rows. Each row is limited to 2 GB."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*{ARCHIVE_SUFFIX}"
    )
    return reader.load(path).select("path", "content")


def iter_captures_by_archive(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[dict]]:
    """Yield an iterator of records, in file order, per `scan_archives` row. Runs on executors."""

    def parse_archive(path: str, content: memoryview) -> Iterator[dict]:
        try:
            yield from (
                capture | {"archive": path} for capture in read_captures(content)
            )
        except ValueError as error:
            raise ValueError(f"{path} is damaged: {error}") from error

    for batch in batches:
        for path, content in zip(*batch.columns):
            yield parse_archive(path.as_py(), memoryview(content.as_buffer()))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read responses and revisits as `CAPTURE_SCHEMA` columns plus `payload` (null for revisits)."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for captures in iter_captures_by_archive(batches):
            for chunk in batched(captures, _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    return scan_archives(spark, path).mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read (page_id, url, html) rows, resolving revisits to the original's html where available."""
    records = read_records(spark, path).withColumn(
        "html", F.col("payload").cast("string")
    )
    is_response = F.col("record_type") == RESPONSE
    responses = records.where(is_response)
    originals = responses.select(
        F.col("record_id").alias("original_id"), "html"
    ).distinct()
    resolved_revisits = skew_join(
        records.where(~is_response).drop("html"), originals, "original_id", "left"
    )
    columns = ["page_id", "url", "html"]
    return responses.select(columns).union(resolved_revisits.select(columns))


def _build_record_metadata(
    pages: DataFrame, crawl_time: datetime, time_column: str | None
) -> DataFrame:
    capture_time = F.coalesce(
        *filter(None, [time_column]), timestamp_literal(crawl_time)
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = F.timestamp_add("SECOND", F.unix_seconds(capture_time), epoch).cast(
        "string"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.concat(F.translate(utc_time, " ", "T"), F.lit("Z")).alias("date"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    return records.withColumn("record_id", _record_id())


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that rewriting a record gives the same output."""
    hex_digest = F.md5(F.concat_ws("\n", "digest", "date", "page_id", "url"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return (record_id, original) for each revisit, shuffling digests but never payloads."""
    is_eligible = F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    headers = store(records.where(is_eligible).drop("payload"), "page-digests")
    original = F.min(F.struct("page_id", "record_id", "url", "date")).alias("original")
    originals = headers.groupBy("digest").agg(original, F.count("*").alias("copies"))
    return (
        skew_join(headers, originals.where(F.col("copies") > 1), "digest")
        .where(F.col("page_id") > F.col("original.page_id"))
        .select("record_id", "original")
        .distinct()
    )


def _encode_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each page as a gzip member and strip its trailing zero byte.

    That byte is the most significant byte of the record's size. It is nonzero for records of 16 MiB
    or more, so an empty member is appended to supply the zero.
    """
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            members = map(
                write_record, batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
            )
            zero_terminated = (
                member + compress_gzip_member(b"") if member[-1] else member
                for member in members
            )
            yield pa.record_batch(
                {"value": pa.array([m[:-1] for m in zero_terminated], pa.binary())}
            )
