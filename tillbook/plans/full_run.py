"""End-to-end pipeline: source files to bronze, silver, gold, reports and the SQL cross-check."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import reconciliation, sql_kpis
from tillbook.operators.kpis import Kpis, row_count
from tillbook.operators.sql_kpis import SilverTables
from tillbook.plans import bronze, gold, silver
from tillbook.scaling.joins import union_all
from tillbook.storage.snapshots import (
    Snapshot,
    SnapshotStore,
    TableListener,
    format_run_id,
)
from tillbook.storage.sql_tables import CatalogTarget, SqlTarget

CROSS_CHECK = "cross_check"

log = logging.getLogger(__name__)


class LayerFailedError(RuntimeError):
    """Raised when a layer fails. Upstream layers are already committed and are reused on retry."""


class RunStopped(Exception):
    """Raise this from `on_table_written` to stop a run on purpose, such as before maintenance."""


@dataclass(frozen=True)
class RunResult:
    """The snapshots of a completed run by layer, and the layers reused from a previous attempt."""

    layers: dict[str, Snapshot]
    reused: frozenset[str]

    def summary(self) -> DataFrame:
        """Return each KPI's SQL cross-check and control total, plus bronze and silver row counts."""
        kpi_tables = gold.read_kpis(self.layers[gold.LAYER])._asdict()
        totals = reconciliation.control_totals(kpi_tables, gold.CONTROL_COLUMNS).select(
            F.col("table_name").alias("kpi"), "control_total"
        )
        row_counts = {
            f"{layer}_{dataset}": row_count(self.layers[layer].table(dataset))
            for layer in (bronze.LAYER, silver.LAYER)
            for dataset in silver.DATASETS
        }
        return (
            self.layers[CROSS_CHECK]
            .table("row_counts")
            .join(totals, "kpi")
            .withColumns(row_counts)
        )

    def table_sizes(self) -> DataFrame:
        """Return each data table's row count, read from storage, and whether it was reused."""
        tables_by_layer = {
            bronze.LAYER: silver.DATASETS,
            silver.LAYER: silver.DATASETS,
            gold.LAYER: self.layers[gold.LAYER].table_names,
        }
        return union_all(
            self.layers[layer]
            .table(name)
            .agg(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("records_count"),
                F.lit(layer in self.reused).alias("reused"),
            )
            for layer in tables_by_layer
            for name in tables_by_layer[layer]
        )


def run_all(
    spark: SparkSession,
    sources: bronze.Sources,
    output_folder: str,
    run_time: datetime,
    further_metrics: bool = True,
    sql_target: SqlTarget = CatalogTarget(),
    on_table_written: TableListener | None = None,
) -> RunResult:
    """Build every layer from the sources, or resume an interrupted run.

    A run is identified by its output folder and run time. Completed layers are reused, so sources
    are not read again once bronze is committed, and rerunning a completed run is a no-op. A layer
    failure raises `LayerFailedError`. Silver is published as soon as it is committed. If publishing
    fails, gold is still built, and the cross-check step retries publishing.
    """
    store = SnapshotStore(spark, output_folder, on_table_written)
    run_id = format_run_id(run_time)
    published: SilverTables | None = None

    def build_silver() -> Snapshot:
        nonlocal published
        snapshot, published = silver.run_silver_step(store, run_time, sql_target)
        return snapshot

    def get_or_publish_silver() -> SilverTables:
        return published or silver.publish_silver(layers[silver.LAYER], sql_target)

    builders: dict[str, Callable[[], Snapshot]] = {
        bronze.LAYER: lambda: bronze.run_bronze(store, sources, run_time),
        silver.LAYER: build_silver,
        gold.LAYER: lambda: gold.run_gold(store, run_time, further_metrics),
        CROSS_CHECK: lambda: run_cross_check(store, run_time, get_or_publish_silver()),
    }
    layers = _find_reusable_layers(store, run_id, builders, further_metrics)
    reused = frozenset(layers)
    for layer, build in builders.items():
        log.info(
            "Run %s: %s %s", run_id, "reusing" if layer in reused else "building", layer
        )
        if layer not in reused:
            try:
                layers[layer] = build()
            except RunStopped:
                raise
            except Exception as error:
                raise LayerFailedError(
                    f"Run {run_id} stopped in the {layer} layer"
                ) from error
    return RunResult(layers, reused)


def _find_reusable_layers(
    store: SnapshotStore, run_id: str, layer_order: Iterable[str], further_metrics: bool
) -> dict[str, Snapshot]:
    """Return committed layers, stopping at the first that is missing, stale or lacks tables.

    A layer is stale if it was completed before its upstream layer.
    """
    layers: dict[str, Snapshot] = {}
    upstream_completed_at = ""
    for layer in layer_order:
        snapshot = store.find(layer, run_id)
        if (
            snapshot is None
            or snapshot.manifest["completed_at"] < upstream_completed_at
        ):
            break
        if (
            layer == gold.LAYER
            and further_metrics
            and not snapshot.manifest["further_metrics"]
        ):
            break
        layers[layer], upstream_completed_at = (
            snapshot,
            snapshot.manifest["completed_at"],
        )
    return layers


def run_cross_check(
    store: SnapshotStore, run_time: datetime, published: SilverTables
) -> Snapshot:
    """Run the SQL KPIs on a run's published silver tables and compare row counts with gold."""
    run_id = format_run_id(run_time)
    draft = store.begin(CROSS_CHECK, run_time)
    gold_results = gold.read_kpis(store.load(gold.LAYER, run_id))
    stacked_kpis = reconciliation.stack_kpis(sql_kpis.all_kpis(published, run_time))
    stored_kpis = draft.write("sql_kpis", stacked_kpis)
    sql_results = Kpis(
        *(stored_kpis.filter(F.col("kpi") == kpi) for kpi in Kpis._fields)
    )
    draft.write(
        "row_counts", reconciliation.compare_row_counts(gold_results, sql_results)
    )
    return draft.commit()
