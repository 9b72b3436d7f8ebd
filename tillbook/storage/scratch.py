"""Store intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.text import named
from tillbook.storage.files import list_names, resolve_path, generate_unique_name

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Folders created by `materialize` in this thread's innermost active `passing_tables` block.
_temp_folders: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillbook/{purpose}-{generate_unique_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to truncate lineage. Use for aggregates shared by several plans."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write the rows as a new Parquet table and read it back.

    Each task writes a file per partition it has rows for, so repartition by `partition_by` first.
    """
    rows.write.partitionBy(*partition_by).parquet(folder, compression=compression)
    if partition_by and not any(
        "=" in name for name in list_names(rows.sparkSession, folder)
    ):
        # An empty partitioned write produces no files, but other readers need one to infer the schema.
        rows.limit(0).write.mode("append").parquet(folder)
    return open_table(rows.sparkSession, folder, rows.schema)


def open_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with all columns, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(folder).select(*map(named, schema.names))


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    lasting: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write the rows to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table supports column pruning and has accurate size statistics. If it
    is small, Spark broadcasts it without first shuffling the other side of a join.
    """
    folder = new_scratch_path(rows.sparkSession, purpose)
    table_df = write_table(rows, folder, partition_by, compression)
    if not lasting and (tracked_folders := _temp_folders.get()) is not None:
        tracked_folders.append(folder)
    return table_df


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized inside the block, except those marked `lasting`."""
    token = _temp_folders.set(tracked_folders := [])
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for file_system, path in (
            resolve_path(spark, folder) for folder in tracked_folders
        ):
            file_system.delete(path, True)
