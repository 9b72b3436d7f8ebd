"""Build a sorted index of WARC archives by external merge sort, and per-URL capture histories.

Each archive is read once, and its captures are sorted locally into a *run*. The runs are then
range-partitioned on sampled split points into partitions of bounded size. A loser tree merges the
runs within each partition, so the index is globally sorted. A URL may span multiple partitions.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.batches import find_run_starts
from tillbook.llm.tables import store
from tillbook.llm.warc import CAPTURE_SCHEMA, iter_captures_by_archive, scan_archives
from tillbook.scaling.windows import (
    ROW,
    SLICE_COLUMN,
    previous_non_null,
    apply_window_functions,
    running_sum,
)

# Ties on URL and timestamp (in seconds) are broken by page ID, nulls first, then storage location.
SORT_COLUMNS = ("url_key", "timestamp", "page_id", "archive", "offset")
CAPTURES_PER_RANGE = 50_000

_CAPTURES_PER_BATCH = 10_000


def build_sorted_runs(spark: SparkSession, path: str) -> DataFrame:
    """Return each archive's captures, with their sort rank within the archive as `place`.

    Runs from different archives can be persisted and unioned, so no archive is read twice.
    """

    def sort_archive_captures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for captures in iter_captures_by_archive(batches):
            run = pa.Table.from_pylist(
                [capture | {"payload": None} for capture in captures], CAPTURE_SCHEMA
            )
            run = run.sort_by(
                [(name, "ascending") for name in SORT_COLUMNS],
                null_placement="at_start",
            )
            yield from run.append_column(
                "place", pa.array(np.arange(len(run)))
            ).to_batches()

    schema = from_arrow_schema(CAPTURE_SCHEMA).add("place", "long")
    return store(
        scan_archives(spark, path).mapInArrow(sort_archive_captures, schema),
        "capture-runs",
    )


def merge_index(
    runs_df: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Merge the output of `build_sorted_runs` into a materialised, globally sorted index.

    `_row` increases in `SORT_COLUMNS` order and `_slice` is the range partition ID, so the result
    can be passed directly to `apply_window_functions`.
    """
    num_partitions = max(ceil(runs_df.count() / range_captures), 1)
    merged_df = (
        runs_df.repartitionByRange(num_partitions, *SORT_COLUMNS)
        .sortWithinPartitions("archive", "place")
        .drop("place")
        .mapInArrow(_merge_range, from_arrow_schema(CAPTURE_SCHEMA))
        .withColumns(
            {SLICE_COLUMN: F.spark_partition_id(), ROW: F.monotonically_increasing_id()}
        )
    )
    return store(merged_df, "capture-index")


def build_capture_histories(index_df: DataFrame) -> DataFrame:
    """Add per-URL capture history columns to the output of `merge_index`.

    `capture_number` is the 1-based position within the URL's history, `previous_timestamp` is null
    for the first capture, and `changed` is true unless the payload matches the previous capture.
    `index_position` is the 1-based row number across the whole index.
    """
    constant_key_df = index_df.withColumn("everything", F.lit(True))
    histories_df = apply_window_functions(
        apply_window_functions(
            constant_key_df, ["everything"], index_position=running_sum(F.lit(1))
        ),
        ["url_key"],
        capture_number=running_sum(F.lit(1)),
        previous=previous_non_null(F.struct("timestamp", "payload_digest")),
    )
    is_unchanged = F.col("payload_digest") == F.col("previous.payload_digest")
    return (
        histories_df.withColumn("previous_timestamp", F.col("previous.timestamp"))
        .withColumn("changed", ~F.coalesce(is_unchanged, F.lit(False)))
        .drop("everything", "previous", SLICE_COLUMN, ROW)
    )


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge k sorted runs with a loser tree (Knuth, TAOCP 5.4.1), in log k comparisons per entry.

    Run i is leaf k + i. Each internal node stores the run that lost the comparison there, so
    advancing the winning run only repeats the comparisons on its path to the root.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(runs)

    def sorts_before(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (a, b) if sorts_before(a, b) else (b, a)
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), k + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted run segments in one range partition. Input rows must be grouped by run."""
    table = pa.Table.from_batches(batches, CAPTURE_SCHEMA).combine_chunks()
    key_columns = {name: table[name] for name in SORT_COLUMNS}
    key_columns["page_id"] = key_columns["page_id"].fill_null(np.iinfo(np.int64).min)
    key_columns = {name: column.to_numpy() for name, column in key_columns.items()}
    entries = list(
        zip(*(column.tolist() for column in key_columns.values()), range(len(table)))
    )
    run_bounds = pairwise([*find_run_starts(key_columns["archive"]), len(table)])
    merged = merge_runs([entries[start:end] for start, end in run_bounds])
    for row_indices in batched((entry[-1] for entry in merged), _CAPTURES_PER_BATCH):
        yield from table.take(list(row_indices)).to_batches()
