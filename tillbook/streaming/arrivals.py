"""Streaming file sources, and a helper to replay a stored table as a stream."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.deliveries import (
    ORDER_FEED,
    to_deliveries,
    build_bronze_records,
    parse_deliveries,
)
from tillbook.streaming.job import StreamJob

MAX_BATCH_BYTES = 64 * 2**30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing folder, splitting a large backlog into micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(folder)
    )


def read_file_stream(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream CSV or XML files from a landing folder, one row per file."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return to_deliveries(
        reader.option("maxBytesPerTrigger", max_batch_bytes).load(folder)
    )


def parse_order_lines(files_df: DataFrame) -> DataFrame:
    """Parse streamed XML files into raw order lines. Only `loading.FileIngest` reports rejected files."""
    return build_bronze_records(parse_deliveries(files_df, ORDER_FEED), ORDER_FEED)


def replay(
    job: StreamJob, df: DataFrame, arrival_col: str, num_chunks: int = 3
) -> DataFrame:
    """Replay a stored table through a new job in arrival order and return the result.

    The rows are written in chunks of roughly equal size. The job stops after each chunk and
    resumes from its checkpoint for the next, like a scheduled job. Unless set on the job or the
    session, the number of state partitions is sized for this table, which is the job's only input.
    """
    if not (
        job.state_partitions or job.spark.conf.get("spark.sql.shuffle.partitions", None)
    ):
        num_cores = job.spark.sparkContext.defaultParallelism
        job.state_partitions = max(df.rdd.getNumPartitions(), num_cores)
    landing_folder = f"{job.folder}/landing"
    for chunk_df in _split_by_arrival_time(df, F.col(arrival_col), num_chunks):
        chunk_df.write.mode("append").parquet(landing_folder)
        job.start(
            read_parquet_stream(job.spark, landing_folder, df.schema)
        ).awaitTermination()
    return job.result()


def _split_by_arrival_time(
    df: DataFrame, arrival_time: Column, num_chunks: int
) -> Iterator[DataFrame]:
    """Split the rows into consecutive arrival time ranges, with each row in exactly one chunk."""
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    upper_bounds = (
        df.agg(
            F.percentile_approx(F.unix_micros(arrival_time), quantiles, 100)
        ).first()[0]
        or []
    )
    for upper_bound in sorted(set(upper_bounds))[:-1]:
        in_chunk = arrival_time <= F.timestamp_micros(F.lit(upper_bound))
        yield df.filter(in_chunk)
        df = df.filter(~in_chunk | arrival_time.isNull())
    yield df
