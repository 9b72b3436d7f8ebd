"""Parquet tables that are updated in batches, with each batch applied exactly once.

    <folder>/_load=<name>/_part=<label>/        one segment (a single write), by partition
    <folder>/_loaded/<number>.json              commit record, written last; lists live segments

Readers only see the segments in the latest commit record, so an interrupted write is invisible.
A resubmitted batch is detected by its id and skipped. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.text import named
from tillbook.session import session_settings
from tillbook.storage import files

BATCH, PART = "_batch", "_part"
# Number of segments of one generation that are compacted into one segment of the next. This keeps
# the segment count logarithmic in the number of batches.
COMPACT_AFTER = 20
# Without a merge function, segments whose combined size reaches this are not worth compacting.
COMPACTION_THRESHOLD_BYTES = 4 * 2**30
# Lets a task that writes to only a few partitions keep a file open for each and skip the sort.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

PartitionFilter = Callable[[str], bool]
MergeFunction = Callable[[DataFrame], DataFrame]


def _all_partitions(label: str) -> bool:
    return True


class _Segment(NamedTuple):
    name: str
    generation: int
    size: int
    parts: list[str]


class _CommitRecord(NamedTuple):
    batch_id: int | None = None
    # All committed batch ids, as ascending inclusive ranges.
    loaded: Sequence[Sequence[int]] = ()
    fields: Sequence[dict] = ()
    loads: Sequence[Sequence] = ()

    def select(self, partition_filter: PartitionFilter) -> list[_Segment]:
        pruned = (
            _Segment(*metadata, list(filter(partition_filter, labels)))
            for *metadata, labels in self.loads
        )
        return [segment for segment in pruned if segment.parts]


class BatchTable:
    """A table that supports idempotent batch appends and overwrites.

    `part` computes each row's partition label, such as its month, unless the rows already have a
    `_part` column. Labels may contain letters, digits and hyphens. Filtered reads only touch files
    in the selected partitions. `fold` merges rows during compaction and must preserve their
    columns. Later batches may add columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        part: Column | None = None,
        fold: MergeFunction | None = None,
        compact_after: int = COMPACT_AFTER,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._part = part
        self._fold = fold
        self._compact_after = compact_after
        self._journal = files.CommitLog(spark, f"{folder}/_loaded")

    def is_loaded(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(start <= batch_id <= end for start, end in self._record().loaded)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._record().loaded)

    def append(
        self,
        batch_id: int,
        rows: DataFrame,
        keep: PartitionFilter = _all_partitions,
        arranged: bool = False,
    ) -> None:
        """Append a batch unless already committed, dropping existing partitions that fail `keep`.

        Set `arranged` if the rows are already clustered by partition, to avoid a shuffle.
        """
        if self.is_loaded(batch_id):
            return
        record = self._record()
        retained, to_compact, generation = self._due_for_merging(record.select(keep))
        rows = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        is_partitioned = True
        if PART not in rows.columns:
            is_partitioned = self._part is not None
            rows = rows.withColumn(
                PART, self._part.cast("string") if is_partitioned else F.lit("all")
            )
        if to_compact:
            rows = rows.unionByName(
                self._scan(record, to_compact), allowMissingColumns=True
            )
            rows = self._fold(rows) if self._fold else rows
        if to_compact or (is_partitioned and not arranged):
            rows = rows.hint("rebalance", *[PART] * is_partitioned)
        with session_settings(
            rows.sparkSession, _UNSORTED_WRITE_SETTINGS if arranged else {}
        ):
            self._commit(record, batch_id, retained, rows, generation)

    def replace(
        self,
        batch_id: int,
        rows: DataFrame,
        partition_filter: PartitionFilter = _all_partitions,
        arranged: bool = False,
    ) -> None:
        """Overwrite the matching partitions with a batch, unless it is already committed."""
        self.append(
            batch_id,
            rows,
            keep=lambda label: not partition_filter(label),
            arranged=arranged,
        )

    def rearrange(self, rows: DataFrame, partition_filter: PartitionFilter) -> None:
        """Rewrite partitions with their rows from `read_located`, one file per task and new label."""
        record = self._record()
        retained = record.select(lambda label: not partition_filter(label))
        self._commit(record, record.batch_id, retained, rows, generation=-1)

    def read(self, partition_filter: PartitionFilter = _all_partitions) -> DataFrame:
        """Read the matching partitions, by default the whole table."""
        return self.read_located(partition_filter).drop(BATCH, PART)

    def read_with_batch_ids(self, before: int | None = None) -> DataFrame:
        """Read the table with batch ids in `_batch`, optionally as of just before a given batch."""
        return self.read_located(before=before).drop(PART)

    def read_last_batch(self) -> DataFrame:
        """Read the rows of the batch that was just appended."""
        record = self._record()
        rows = self._scan(record, [_Segment(*record.loads[-1])])
        return rows.filter(F.col(BATCH) == record.batch_id).drop(BATCH, PART)

    def read_located(
        self,
        partition_filter: PartitionFilter = _all_partitions,
        before: int | None = None,
    ) -> DataFrame:
        """Read the table with `_batch`, `_part` and Spark's hidden file `_metadata` column."""
        record = self._record(before)
        if not record.loaded:
            raise FileNotFoundError(f"No batch has been loaded into {self.folder}")
        return self._scan(record, record.select(partition_filter))

    def _record(self, before: int | None = None) -> _CommitRecord:
        records = (_CommitRecord(**content) for content in self._journal.newest_first())
        return next(
            (r for r in records if before is None or r.batch_id < before),
            _CommitRecord(),
        )

    def _due_for_merging(
        self, segments: list[_Segment]
    ) -> tuple[list[_Segment], list[_Segment], int]:
        """Return the segments to retain, those to compact, and the new segment's generation."""
        to_compact, generation = [], 0
        while True:
            candidates = [
                segment for segment in segments if segment.generation == generation
            ]
            candidates = candidates[1 - self._compact_after :]
            is_eligible = (
                self._fold
                or sum(segment.size for segment in candidates)
                < COMPACTION_THRESHOLD_BYTES
            )
            if len(candidates) + 1 < self._compact_after or not is_eligible:
                return (
                    [segment for segment in segments if segment not in to_compact],
                    to_compact,
                    generation,
                )
            to_compact, generation = to_compact + candidates, generation + 1

    def _scan(self, record: _CommitRecord, segments: list[_Segment]) -> DataFrame:
        schema = StructType.fromJson({"fields": record.fields})
        paths = [
            f"{self._path(segment.name)}/{PART}={part}"
            for segment in segments
            for part in segment.parts
        ]
        reader = self.spark.read.schema(StructType([*schema]).add("_load", "string"))
        reader = reader.option("basePath", self.folder) if paths else reader
        return reader.parquet(*paths).select(*map(named, schema.names))

    def _commit(
        self,
        record: _CommitRecord,
        batch_id: int,
        retained: list[_Segment],
        rows: DataFrame,
        generation: int,
    ) -> None:
        path = self._path(name := files.generate_unique_name())
        rows.write.partitionBy(PART).parquet(path)
        labels = [
            n.partition("=")[2] for n in files.list_names(self.spark, path) if "=" in n
        ]
        segment = _Segment(
            name, generation, files.get_size_bytes(self.spark, path), labels
        )
        fields = {
            f["name"]: f for f in (*record.fields, *rows.schema.jsonValue()["fields"])
        }
        batch_ranges = _add_batch_id(record.loaded, batch_id)
        self._journal.append(
            _CommitRecord(
                batch_id, batch_ranges, [*fields.values()], [*retained, segment]
            )._asdict()
        )

    def _path(self, segment_name: str) -> str:
        return f"{self.folder}/_load={segment_name}"


def _add_batch_id(ranges: Sequence[Sequence[int]], batch_id: int) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted([*ranges, [batch_id, batch_id]]):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts with ascending batch ids.

    An upsert writes only the changed rows, and reads merge the versions of each key. By default
    the row with the highest `newest_by` values is kept, with ties going to the latest batch. A
    custom `fold` can combine versions instead, so that upserts need not look up existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        fold: MergeFunction | None = None,
        compact_after: int = COMPACT_AFTER,
    ) -> None:
        self.keys = list(keys)
        self._newest_by = newest_by
        self._own_fold = fold
        self._batches = BatchTable(
            spark, folder, fold=self._fold, compact_after=compact_after
        )

    def is_loaded(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._batches.is_loaded(batch_id)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._batches.exists()

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Insert or update rows, at most one per key, unless the batch is already committed."""
        self._batches.append(batch_id, changes_df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of just before a given batch."""
        return self._fold(self._batches.read_located(before=before)).drop(BATCH, PART)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current row for each key that occurs in `lookup_df`."""
        keys_df = lookup_df.select(*self.keys).distinct()
        versions_df = self._batches.read_located().join(keys_df, self.keys, "left_semi")
        return self._fold(versions_df).drop(BATCH, PART)

    def _fold(self, versions_df: DataFrame) -> DataFrame:
        if self._own_fold:
            metadata_cols = {BATCH: F.lit(None).cast("long"), PART: F.lit("all")}
            return self._own_fold(versions_df.drop(*metadata_cols)).withColumns(
                metadata_cols
            )
        newest_first = [F.desc(name) for name in (*self._newest_by, BATCH)]
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*newest_first)
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
