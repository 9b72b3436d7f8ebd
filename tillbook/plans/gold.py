"""Gold layer: KPI and metric tables, business reports and a manifest.

Monetary values are stored as decimals, so that reports and control totals are exact.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import (
    kpis,
    products,
    reconciliation,
    reports,
    segments,
    totals,
    trends,
)
from tillbook.operators.kpis import Kpis
from tillbook.plans import silver
from tillbook.session import run_concurrently
from tillbook.storage.scratch import checkpoint, materialize
from tillbook.storage.snapshots import (
    Snapshot,
    SnapshotDraft,
    SnapshotStore,
    format_run_id,
)

LAYER = "gold"

Metric = Callable[[DataFrame, DataFrame], DataFrame]

OPTIONAL_METRICS = ("customer_segmentation", "product_analysis", "seasonal_analysis")
REPORT_WRITERS = (reports.write_text_report, reports.write_json_report)
# Output table for each seasonal dimension.
SEASONAL_TABLES = {
    "month": "seasonal_analysis_monthly_trends",
    "day_of_week": "seasonal_analysis_dow_trends",
    "hour_of_day": "seasonal_analysis_hourly_trends",
}
# The column whose sum serves as each table's control total.
CONTROL_COLUMNS = {
    "repeat_customers": "number_of_orders",
    "monthly_trends": "total_revenue",
    "regional_revenue": "regional_revenue",
    "top_customers_30d": "recent_spend",
    "customer_segmentation": "total_spent",
    "product_analysis": "total_revenue",
    **dict.fromkeys(SEASONAL_TABLES.values(), "total_amount"),
}


def run_gold(
    store: SnapshotStore,
    run_time: datetime,
    further_metrics: bool = True,
    **custom_metrics: Metric
) -> Snapshot:
    """Build a run's gold snapshot from its committed silver snapshot.

    The four KPIs and both reports are always written. `further_metrics` adds the segmentation,
    product and seasonal tables. Each entry in `custom_metrics` maps an additional table name to a
    function that computes it from (silver orders, silver customers).
    """
    silver_snapshot = store.load(silver.LAYER, format_run_id(run_time))
    lines = silver_snapshot.table("orders")
    customers = silver_snapshot.table("customers")
    draft = store.begin(LAYER, run_time)

    def write_metric(name: str, metric: Metric) -> None:
        draft.write(name, metric(lines, customers))

    metrics, jobs = dict(custom_metrics), []
    if further_metrics:
        metrics["product_analysis"] = products.product_analysis
        jobs.append(partial(_write_seasonal_tables, draft, lines, customers))
    jobs += (partial(write_metric, name, metric) for name, metric in metrics.items())
    run_concurrently(
        store.spark,
        partial(_write_kpis, draft, lines, customers, further_metrics),
        *jobs
    )
    return draft.commit(
        further_metrics=further_metrics,
        kpis_calculated=len(Kpis._fields),
        additional_metrics_calculated=further_metrics * len(OPTIONAL_METRICS)
        + len(custom_metrics),
        reports_generated=len(REPORT_WRITERS),
    )


def _write_kpis(
    draft: SnapshotDraft, lines: DataFrame, customers: DataFrame, with_segments: bool
) -> None:
    """Write the KPI tables, their reports and, optionally, the customer segmentation.

    Repeat customers, regional revenue and segmentation share a single scan of the lines.
    """
    # Silver repeats a buyer's lines in each of their regions, so each region has the full count.
    order_count = F.count_distinct("order_id").alias("number_of_orders")
    buyer_region_totals = totals.aggregate_lines(
        lines, ["mobile_number", "region"], order_count
    )
    buyer_region_totals, monthly_trends, top_customers = run_concurrently(
        draft.spark,
        partial(materialize, buyer_region_totals, "buyers"),
        lambda: draft.write("monthly_trends", kpis.monthly_trends(lines, customers)),
        lambda: draft.write("top_customers_30d", kpis.top_customers(lines, customers)),
    )
    max_order_count = F.max("number_of_orders").alias("number_of_orders")
    buyers = totals.roll_up(buyer_region_totals, ["mobile_number"], max_order_count)

    def write_reports() -> None:
        repeat_customers, regional_revenue = run_concurrently(
            draft.spark,
            lambda: draft.write(
                "repeat_customers", kpis.build_repeat_customers(buyers, customers)
            ),
            lambda: draft.write(
                "regional_revenue", kpis.rank_regions(buyer_region_totals)
            ),
        )
        stored_kpis = Kpis(
            repeat_customers, monthly_trends, regional_revenue, top_customers
        )
        jobs = (
            partial(writer, stored_kpis, draft.folder, draft.run_time)
            for writer in REPORT_WRITERS
        )
        run_concurrently(draft.spark, *jobs)

    def write_segments() -> None:
        segmented = segments.segment_buyers(segments.select_lifetime_columns(buyers))
        draft.write(
            "customer_segmentation", kpis.join_customer_details(segmented, customers)
        )

    run_concurrently(
        draft.spark, write_reports, *([write_segments] if with_segments else [])
    )


def _write_seasonal_tables(
    draft: SnapshotDraft, lines: DataFrame, customers: DataFrame
) -> None:
    seasonal_trends = checkpoint(trends.seasonal_trends(lines, customers))
    for dimension, name in SEASONAL_TABLES.items():
        draft.write(name, seasonal_trends.filter(F.col("dimension") == dimension))


def read_kpis(gold: Snapshot) -> Kpis:
    """Read the four KPI tables from a gold snapshot."""
    return Kpis(*map(gold.table, Kpis._fields))


def control_totals(gold: Snapshot) -> DataFrame:
    """Compute the row count and control total of each standard table stored in a gold snapshot."""
    tables = {
        name: gold.table(name) for name in CONTROL_COLUMNS if name in gold.table_names
    }
    return reconciliation.control_totals(tables, CONTROL_COLUMNS)
