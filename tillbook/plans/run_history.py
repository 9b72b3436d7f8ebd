"""Point-in-time replay of past runs and auditing of their stored results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_literal, month_key
from tillbook.plans import bronze, silver
from tillbook.scaling.joins import union_all
from tillbook.storage.snapshots import Snapshot, SnapshotStore


def bronze_as_of(
    store: SnapshotStore,
    raw_customers: DataFrame,
    raw_lines: DataFrame,
    run_time: datetime,
) -> Snapshot:
    """Write a bronze snapshot of the raw rows ingested at or before `run_time`."""
    is_ingested = F.col("_ingestion_timestamp") <= timestamp_literal(run_time)
    customers = raw_customers.filter(is_ingested)
    lines = raw_lines.filter(is_ingested)
    return bronze.write_bronze(store, customers, lines, run_time)


def run_as_of(
    store: SnapshotStore,
    raw_customers: DataFrame,
    raw_lines: DataFrame,
    run_time: datetime,
) -> Snapshot:
    """Write bronze and silver snapshots from the raw rows ingested at or before `run_time`.

    Audits scan the full snapshot, so its order lines are not partitioned by month.
    """
    bronze_snapshot = bronze_as_of(store, raw_customers, raw_lines, run_time)
    return silver.build_silver(
        store,
        bronze_snapshot.table("customers"),
        bronze_snapshot.table("orders"),
        run_time,
        validate=False,
        by_month=False,
    )


def monthly_totals_by_run(store: SnapshotStore, run_ids: Sequence[str]) -> DataFrame:
    """Aggregate line count, distinct orders and revenue by month for each run's silver snapshot."""
    lines = union_all(
        store.load(silver.LAYER, run_id)
        .table("orders")
        .select(F.lit(run_id).alias("run_id"), "order_date", "order_id", "total_amount")
        for run_id in run_ids
    )
    return monthly_totals(lines, "run_id")


def monthly_totals(silver_orders: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate line count, distinct orders and revenue by month and any `group_columns`."""
    return silver_orders.groupBy(
        *group_columns, month_key(F.col("order_date")).alias("month")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
    )
