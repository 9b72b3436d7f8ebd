"""The silver layer: cleaned, validated and enriched customers and order lines."""

import logging
import threading
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import cleaning, enrichment, quality
from tillbook.operators.columns import flatten_extra_fields
from tillbook.operators.kpis import row_count
from tillbook.operators.sql_kpis import SilverTables
from tillbook.plans import bronze
from tillbook.schema import ORDER_MONTH
from tillbook.session import run_concurrently
from tillbook.storage.scratch import materialize
from tillbook.storage.snapshots import (
    Snapshot,
    SnapshotDraft,
    SnapshotStore,
    format_run_id,
)
from tillbook.storage.sql_tables import CatalogTarget, SqlTarget

LAYER = "silver"
DATASETS = ("customers", "orders")

# Prevents runs in other threads from replacing the tables before a run has read its own back.
_publish_lock = threading.Lock()

log = logging.getLogger(__name__)


class SilverStepResult(NamedTuple):
    """A committed silver snapshot and its published SQL tables, if any."""

    snapshot: Snapshot
    published: SilverTables | None = None


def run_silver_step(
    store: SnapshotStore, run_time: datetime, target: SqlTarget | None = None
) -> SilverStepResult:
    """Run the silver layer as a standalone step and publish it if a target is given.

    Downstream layers read the snapshot, so a publish failure is logged rather than raised.
    """
    snapshot = run_silver(store, run_time)
    try:
        return SilverStepResult(snapshot, target and publish_silver(snapshot, target))
    except Exception as error:
        log.error(
            "Run %s: silver is stored but not published: %s",
            format_run_id(run_time),
            error,
        )
        return SilverStepResult(snapshot)


def run_silver(store: SnapshotStore, run_time: datetime) -> Snapshot:
    """Build a run's silver snapshot from its stored bronze snapshot."""
    source = store.load(bronze.LAYER, format_run_id(run_time))
    return build_silver(
        store, source.table("customers"), source.table("orders"), run_time
    )


def build_silver(
    store: SnapshotStore,
    raw_customers: DataFrame,
    raw_lines: DataFrame,
    run_time: datetime,
    validate: bool = True,
    by_month: bool = True,
) -> Snapshot:
    """Build and write the silver `customers` and `orders` tables from the given bronze rows.

    With `validate`, also write `checks` (quality check results for the cleaned rows) and
    `statistics` (a summary per dataset). Failed checks neither drop rows nor fail the run.
    `by_month` partitions orders by month, at the cost of a second shuffle of the order lines.
    """
    draft = store.begin(LAYER, run_time)
    lines = cleaning.clean_orders(flatten_bronze_lines(raw_lines), run_time)
    customers = cleaning.clean_customers(flatten_bronze_customers(raw_customers))
    if not validate:
        _write_enriched(draft, customers, lines, by_month)
        return draft.commit()

    # Checks and enrichment both read the cleaned rows; materializing is cheaper than reparsing.
    lines, customers = run_concurrently(
        store.spark,
        partial(materialize, lines, "cleaned_lines"),
        partial(materialize, customers, "cleaned_customers"),
    )
    checks, silver_tables = run_concurrently(
        store.spark,
        lambda: draft.write(
            "checks", quality.check_datasets(customers, lines, run_time)
        ),
        lambda: _write_enriched(draft, customers, lines, by_month),
    )
    counts = _count_rows(
        "customers", raw_customers, customers, silver_tables.silver_customers
    ).unionByName(_count_rows("orders", raw_lines, lines, silver_tables.silver_orders))
    draft.write("statistics", _build_statistics(counts, checks))
    return draft.commit()


def flatten_bronze_lines(raw: DataFrame) -> DataFrame:
    """Flatten the extra fields of bronze lines into columns, avoiding silver column names."""
    return flatten_extra_fields(
        raw, [*enrichment.line_features(), *enrichment.CUSTOMER_ATTRIBUTES]
    )


def flatten_bronze_customers(raw: DataFrame) -> DataFrame:
    """Flatten the extra fields of bronze customers into columns, avoiding silver column names."""
    return flatten_extra_fields(raw, enrichment.customer_features())


def _write_enriched(
    draft: SnapshotDraft, customers: DataFrame, lines: DataFrame, by_month: bool
) -> SilverTables:
    silver_customers = draft.write(
        "customers", enrichment.enrich_customers(customers, draft.run_time)
    )
    orders = enrichment.enrich_orders(lines, silver_customers, draft.run_time, by_month)
    return SilverTables(
        silver_customers, draft.write("orders", orders, ORDER_MONTH if by_month else ())
    )


def _count_rows(
    dataset: str, raw: DataFrame, cleaned: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Count rows directly from the tables, since observed metrics can double-count a task."""
    return raw.agg(F.count("*").alias("initial_records")).withColumns(
        {
            "dataset": F.lit(dataset),
            "silver_records": row_count(enriched),
            "original_columns": F.lit(len(cleaned.columns)),
            "enriched_columns": F.lit(len(enriched.columns)),
        }
    )


def _build_statistics(counts: DataFrame, checks: DataFrame) -> DataFrame:
    return counts.join(quality.summarize_checks(checks), "dataset").select(
        "dataset",
        "initial_records",
        F.col("total_records").alias("final_records"),
        (F.col("initial_records") - F.col("total_records")).alias("records_removed"),
        "silver_records",
        "original_columns",
        "enriched_columns",
        "total_checks",
        "checks_passed",
        "issues_count",
        "status",
        "overall_status",
    )


def publish_silver(
    snapshot: Snapshot, target: SqlTarget = CatalogTarget()
) -> SilverTables:
    """Overwrite the SQL tables `silver_customers` and `silver_orders`, then read them back."""
    with _publish_lock:
        for dataset in DATASETS:
            target.replace(
                snapshot.spark, f"{LAYER}_{dataset}", snapshot.stored(dataset)
            )
        return read_published_silver(snapshot.spark, target)


def read_published_silver(spark: SparkSession, target: SqlTarget) -> SilverTables:
    """Read the currently published silver tables from `target`."""
    return SilverTables(*(target.read(spark, name) for name in SilverTables._fields))
