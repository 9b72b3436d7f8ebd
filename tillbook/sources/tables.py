"""Readers for raw tables stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schema
from tillbook.session import clone_session

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(schema.TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_in_small_splits(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like `read_table`, but limit each input split to `SPLIT_BYTES` or a single larger row group.

    Rows take about ten times as much space in memory as in Parquet, and a task that sorts them, or
    shuffles them into more than 200 partitions, buffers its entire input. A scan takes its split
    size from the session that opened the files, so the caller's settings can stay unchanged.
    """
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    if parse_byte_size(spark.conf.get(SPLIT_SETTING)) <= SPLIT_BYTES:
        return read_table(spark, data_dir, table_name)
    df = read_table(
        clone_session(spark, {SPLIT_SETTING: str(SPLIT_BYTES)}), data_dir, table_name
    )
    # A union uses the session of its first input, which is empty and is optimized out of the plan.
    return (
        spark.sql("VALUES (0) LIMIT 0")
        .select()
        .unionByName(df, allowMissingColumns=True)
    )
