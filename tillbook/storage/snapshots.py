"""Snapshots of the bronze, silver and gold layers, one per run.

    <root>/<layer>/<run id>/attempt-<n>/<table>/
    <root>/<layer>/<run id>/attempt-<n>/manifest.json

The manifest is written last and acts as the commit marker. An attempt without one is incomplete
and is never read. Each attempt writes to a new folder, so earlier runs and attempts are immutable.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.dates import as_utc
from tillbook.storage import files
from tillbook.storage.scratch import open_table, write_table
from tillbook.storage.sql_tables import StoredTable

MANIFEST = "manifest.json"
_ATTEMPT_PREFIX = "attempt-"
# Every run is retained, so better compression is worth slightly slower writes than the default.
_COMPRESSION = "zstd"

# Called with the layer and table name after each table is written. Raising aborts the layer.
TableListener = Callable[[str, str], None]

log = logging.getLogger(__name__)


def format_run_id(run_time: datetime) -> str:
    """Format the run time as a run id: yyyyMMdd_HHmmss in UTC."""
    return f"{as_utc(run_time):%Y%m%d_%H%M%S}"


@dataclass(frozen=True)
class Snapshot:
    """A committed layer of a single run."""

    spark: SparkSession
    folder: str
    manifest: dict[str, Any]

    @property
    def table_names(self) -> list[str]:
        """The layer's table names, in alphabetical order."""
        return sorted(self.manifest["tables"])

    def path(self, name: str) -> str:
        """Return the path of a table or report in the layer."""
        return f"{self.folder}/{name}"

    def stored(self, name: str) -> StoredTable:
        """Return the folder and schema of a table in the layer."""
        return StoredTable(
            self.path(name), StructType.fromJson(self.manifest["tables"][name])
        )

    def table(self, name: str) -> DataFrame:
        """Read a table from the layer."""
        return open_table(self.spark, *self.stored(name))


class SnapshotDraft:
    """A layer that is being written. It is not visible to readers until `commit`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_time: datetime,
        notify: Callable[[str], None],
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.run_time = as_utc(run_time)
        self._notify = notify
        self._schemas: dict[str, Any] = {}
        self._started = time.monotonic()

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back."""
        table_df = write_table(df, f"{self.folder}/{name}", partition_by, _COMPRESSION)
        self._schemas[name] = table_df.schema.jsonValue()
        self._notify(name)
        return table_df

    def commit(self, **metadata: Any) -> Snapshot:
        """Mark the layer complete, recording `metadata` in its manifest."""
        manifest = {
            "run_time": self.run_time.isoformat(),
            "completed_at": datetime.now(UTC).isoformat(timespec="microseconds"),
            "duration_seconds": time.monotonic() - self._started,
            **metadata,
            "tables": self._schemas,
        }
        files.write_json(self.spark, f"{self.folder}/{MANIFEST}", manifest)
        return Snapshot(self.spark, self.folder, manifest)


class SnapshotStore:
    """Manages the snapshots of all runs under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_table_written: TableListener | None = None,
    ) -> None:
        self.spark = spark
        self.root = files.to_absolute_uri(spark, root)
        self._on_table_written = on_table_written or partial(
            log.info, "Wrote %s table %s"
        )

    def begin(self, layer: str, run_time: datetime) -> SnapshotDraft:
        """Start writing a layer. Once committed, it supersedes earlier attempts of that run."""
        run_folder = f"{self.root}/{layer}/{format_run_id(run_time)}"
        attempt_numbers = (
            int(name.removeprefix(_ATTEMPT_PREFIX))
            for name in self._attempts(run_folder)
        )
        folder = (
            f"{run_folder}/{_ATTEMPT_PREFIX}{max(attempt_numbers, default=0) + 1:04d}"
        )
        return SnapshotDraft(
            self.spark, folder, run_time, partial(self._on_table_written, layer)
        )

    def find(self, layer: str, run_id: str) -> Snapshot | None:
        """Return the latest committed snapshot of a run's layer, or None if there is none."""
        run_folder = f"{self.root}/{layer}/{run_id}"
        for attempt in reversed(self._attempts(run_folder)):
            folder = f"{run_folder}/{attempt}"
            if files.exists(self.spark, f"{folder}/{MANIFEST}"):
                manifest = files.read_json(self.spark, f"{folder}/{MANIFEST}")
                return Snapshot(self.spark, folder, manifest)
        return None

    def load(self, layer: str, run_id: str) -> Snapshot:
        """Return the latest committed snapshot of a run's layer, raising if there is none."""
        snapshot = self.find(layer, run_id)
        if snapshot is None:
            raise FileNotFoundError(
                f"Run {run_id} has no complete {layer} layer in {self.root}"
            )
        return snapshot

    def run_ids(self, layer: str) -> list[str]:
        """Return the ids of the runs that committed the layer, oldest first."""
        all_run_ids = files.list_names(self.spark, f"{self.root}/{layer}")
        return [run_id for run_id in all_run_ids if self.find(layer, run_id)]

    def _attempts(self, run_folder: str) -> list[str]:
        names = files.list_names(self.spark, run_folder)
        return [name for name in names if name.startswith(_ATTEMPT_PREFIX)]
