"""Queries for layer and end-to-end pipeline runs, their reports, and incremental loads."""

from contextlib import suppress
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_literal, utc_date
from tillbook.functions.numbers import cast_decimals_to_double, coalesce_zero
from tillbook.operators import cleaning, enrichment, kpis, profiling, reports
from tillbook.operators.kpis import Kpis
from tillbook.plans import full_run, gold, incremental, run_history, silver
from tillbook.plans.orders_table import SilverOrdersTable
from tillbook.queries.shop import RUN_TIME, ShopDataset
from tillbook.scaling.joins import skew_join, union_all
from tillbook.session import run_concurrently
from tillbook.storage.batch_tables import BATCH, BatchTable
from tillbook.storage.scratch import checkpoint, materialize, new_scratch_path
from tillbook.storage.sql_tables import FolderTarget

PAST_RUN_TIMES = (datetime(2025, 11, 1, tzinfo=UTC), datetime(2025, 12, 1, tzinfo=UTC))
REFRESH_FROM = datetime(2025, 11, 15, tzinfo=UTC)


def silver_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver layer and return cleaning, validation and enrichment stats per dataset."""
    shop = ShopDataset(spark, data_dir)
    snapshot = silver.build_silver(
        shop.new_store(), shop.raw_customers, shop.raw_lines, RUN_TIME
    )
    return snapshot.table("statistics")


def silver_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver as SQL tables and profile every column of the published data."""
    published = silver.publish_silver(ShopDataset(spark, data_dir).store_silver())
    return profiling.column_totals(published._asdict())


def silver_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a successful publish, a later run that fails to publish, and a retry of that run.

    Return the snapshot row count and the totals visible to a new SQL reader, per attempt and table.
    """

    def fail_publish() -> None:
        raise OSError("The drill interrupts this publication")

    shop = ShopDataset(spark, data_dir)
    store = shop.new_store()
    tables_dir = new_scratch_path(spark, "tables")
    previous_run_time = PAST_RUN_TIMES[-1]
    ingest = partial(
        run_history.bronze_as_of, store, shop.raw_customers, shop.raw_lines
    )
    run_concurrently(
        spark, partial(ingest, previous_run_time), partial(ingest, RUN_TIME)
    )
    attempts = [(previous_run_time, None), (RUN_TIME, fail_publish), (RUN_TIME, None)]
    summary_dfs = []
    for attempt, (run_time, approval_hook) in enumerate(attempts, start=1):
        step_result = silver.run_silver_step(
            store, run_time, FolderTarget(tables_dir, approval_hook)
        )
        published_tables = silver.read_published_silver(spark, FolderTarget(tables_dir))
        revenue_exprs = F.lit(None), coalesce_zero(F.sum("total_amount"))
        summary_dfs += (
            df.agg(
                F.lit(attempt).alias("attempt"),
                F.lit(table_name).alias("table_name"),
                F.lit(step_result.published is not None).alias("published"),
                F.lit(step_result.snapshot.table(dataset).count())
                .cast("long")
                .alias("snapshot_rows"),
                F.count("*").alias("sql_rows"),
                revenue_expr.cast("double").alias("sql_revenue"),
            )
            for dataset, table_name, df, revenue_expr in zip(
                silver.DATASETS,
                published_tables._fields,
                published_tables,
                revenue_exprs,
            )
        )
    return union_all(summary_dfs)


def gold_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold layer on stored silver and return each table's row count and control total."""
    shop = ShopDataset(spark, data_dir)
    store = shop.new_store()
    shop.store_silver(store)
    return cast_decimals_to_double(gold.control_totals(gold.run_gold(store, RUN_TIME)))


def files_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from source files to reports and the SQL cross-check."""
    sources = ShopDataset(spark, data_dir).deliveries
    run = full_run.run_all(spark, sources, new_scratch_path(spark, "runs"), RUN_TIME)
    return cast_decimals_to_double(run.summary())


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run midway through silver, resume it, and return its table sizes."""

    def stop_in_silver(layer: str, table: str) -> None:
        if (layer, table) == (silver.LAYER, "customers"):
            raise full_run.RunStopped

    sources = ShopDataset(spark, data_dir).deliveries
    start_run = partial(
        full_run.run_all, spark, sources, new_scratch_path(spark, "runs"), RUN_TIME
    )
    with suppress(full_run.RunStopped):
        start_run(on_table_written=stop_in_silver)
    return start_run().table_sizes()


def _checkpoint_kpis(shop: ShopDataset) -> Kpis:
    kpi_tables = kpis.compute_kpis(*shop.stored_sales())
    return Kpis(
        *run_concurrently(shop.spark, *(partial(checkpoint, df) for df in kpi_tables))
    )


def business_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business report as text and return one row per line of text."""
    kpi_tables = _checkpoint_kpis(ShopDataset(spark, data_dir))
    return reports.write_text_report(
        kpi_tables, new_scratch_path(spark, "reports"), RUN_TIME
    )


def business_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business report as JSON and read its records back."""
    report_dir = new_scratch_path(spark, "reports")
    reports.write_json_report(
        _checkpoint_kpis(ShopDataset(spark, data_dir)), report_dir, RUN_TIME
    )
    return reports.read_json_report(spark, report_dir, RUN_TIME)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three runs to one snapshot store and return the monthly totals of each run."""
    shop = ShopDataset(spark, data_dir)
    store = shop.new_store()
    run = partial(run_history.run_as_of, store, shop.raw_customers, shop.raw_lines)
    run_concurrently(
        spark, *(partial(run, run_time) for run_time in (*PAST_RUN_TIMES, RUN_TIME))
    )
    return cast_decimals_to_double(
        run_history.monthly_totals_by_run(store, store.run_ids(silver.LAYER))
    )


def orders_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append yearly batches to silver, replay the last one, and return monthly totals per batch."""
    shop = ShopDataset(spark, data_dir)
    customers = materialize(shop.silver_customers, "silver_customers")
    table = BatchTable(spark, new_scratch_path(spark, "silver_orders"))
    ingested_at = F.col("_ingestion_timestamp")
    year_rows = (
        shop.raw_lines.select(F.year(utc_date(ingested_at))).distinct().collect()
    )
    years = sorted(year for (year,) in year_rows) or [RUN_TIME.year]
    for year in [*years, years[-1]]:
        year_bounds = timestamp_literal(
            datetime.min.replace(year=year)
        ), timestamp_literal(datetime.max.replace(year=year))
        batch_df = shop.raw_lines.filter(ingested_at.between(*year_bounds))
        incremental.append_orders(table, year, batch_df, customers, RUN_TIME)
    stored_df = table.read_with_batch_ids().withColumn(
        "batch_year", F.col(BATCH).cast("int")
    )
    return cast_decimals_to_double(run_history.monthly_totals(stored_df, "batch_year"))


def silver_orders_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer updates to silver and return totals by mobile number, name and region."""
    shop = ShopDataset(spark, data_dir)
    initial_customers = materialize(shop.silver_customers, "silver_customers")
    customer_table = incremental.CustomerTable(
        spark, new_scratch_path(spark, "customers")
    )
    orders_table = SilverOrdersTable(spark, new_scratch_path(spark, "silver_orders"))
    customer_table.start_from(initial_customers)
    lines = enrichment.enrich_orders(
        shop.lines, initial_customers, RUN_TIME, by_month=True
    )
    orders_table.append(0, lines, arranged=True)
    updates = shop.table("customer_updates")
    changed_mobiles = incremental.apply_customer_updates(
        customer_table, orders_table, 1, updates
    )
    totals = (
        orders_table.read()
        .groupBy("mobile_number", "customer_name", "region")
        .agg(F.count("*").alias("line_count"), F.sum("total_amount").alias("revenue"))
    )
    flagged_df = skew_join(
        totals,
        changed_mobiles.withColumn("restated", F.lit(True)),
        "mobile_number",
        "left",
    )
    return cast_decimals_to_double(flagged_df.fillna(False, ["restated"]))


def silver_orders_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver by ingestion date, compact it, and return monthly totals and file stats."""
    shop = ShopDataset(spark, data_dir)
    customers = materialize(shop.silver_customers, "silver_customers")
    orders = enrichment.enrich_orders(shop.lines_with_load_time, customers, RUN_TIME)
    orders_with_load_date = orders.withColumn(
        "_ingestion_timestamp", utc_date(F.col("_ingestion_timestamp"))
    )
    table = SilverOrdersTable(spark, new_scratch_path(spark, "silver_orders"))
    table.append(0, orders_with_load_date, load_date="_ingestion_timestamp")
    load_day_counts = (
        table.files().groupBy("month").agg(F.count_distinct("part").alias("load_days"))
    )
    table.compact()
    file_stats = (
        table.files()
        .groupBy("month")
        .agg(F.count("*").alias("file_count"), F.sum("file_bytes").alias("total_bytes"))
    )
    monthly_totals = run_history.monthly_totals(table.read())
    return cast_decimals_to_double(
        load_day_counts.join(monthly_totals, "month").join(file_stats, "month")
    )


def monthly_trends_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly trends KPI, merge in a later batch, and return the changes."""
    shop = ShopDataset(spark, data_dir)
    table = incremental.MonthlyTrendsTable(
        spark, new_scratch_path(spark, "monthly_trends")
    )
    is_new = F.col("_ingestion_timestamp") >= timestamp_literal(REFRESH_FROM)
    for batch_id, batch_filter in enumerate([~is_new, is_new]):
        lines = cleaning.clean_orders(shop.raw_lines.filter(batch_filter), RUN_TIME)
        table.refresh(batch_id, lines, shop.customers)
    return cast_decimals_to_double(table.changes_since(batch_id=1))
