"""Queries that replay a stored table through a streaming job in batches, restarting in between."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.queries.shop import RUN_TIME, ShopDataset
from tillbook.sources.deliveries import EXTRA_FIELDS
from tillbook.storage.scratch import materialize, new_scratch_path
from tillbook.streaming import kpis, layers, loading
from tillbook.streaming.arrivals import replay
from tillbook.streaming.job import SalesJob, StreamJob


def _replay_lines(shop: ShopDataset, job_class: type[StreamJob]) -> DataFrame:
    job_args = [shop.spark, new_scratch_path(shop.spark, job_class.table_name)]
    if issubclass(job_class, SalesJob):
        job_args.append(materialize(shop.silver_customers, "silver_customers"))
    return replay(
        job_class(*job_args, run_time=RUN_TIME), shop.raw_lines, "_ingestion_timestamp"
    )


def stream_order_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order XML files into bronze as they arrive, each exactly once."""
    job = loading.FileIngest(spark, new_scratch_path(spark, "bronze_orders"))
    files = ShopDataset(spark, data_dir).table("order_xml_files")
    return replay(job, files, "delivered_at").drop(EXTRA_FIELDS)


def stream_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all layers as customer and order files arrive, and return the four KPIs' rows."""
    job = layers.FilesToGold(
        spark, new_scratch_path(spark, "layers"), run_time=RUN_TIME
    )
    files = layers.union_feeds(*ShopDataset(spark, data_dir).deliveries)
    return cast_decimals_to_double(replay(job, files, "delivered_at"))


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich incoming lines into silver, quarantining invalid ones."""
    return _replay_lines(ShopDataset(spark, data_dir), loading.SilverOrders)


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order line stream, emitting each line once."""
    return _replay_lines(ShopDataset(spark, data_dir), loading.DistinctLines)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming updates into the customer table, handling out-of-order arrivals."""
    shop = ShopDataset(spark, data_dir)
    job = loading.CustomerUpserts(
        spark, new_scratch_path(spark, "customers"), shop.customers
    )
    return replay(job, shop.table("customer_updates"), "_ingestion_timestamp")


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly order counts and revenue."""
    return cast_decimals_to_double(
        _replay_lines(ShopDataset(spark, data_dir), kpis.MonthlyTrends)
    )


def stream_daily_regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily revenue per region, reporting late-arriving lines separately."""
    return cast_decimals_to_double(
        _replay_lines(ShopDataset(spark, data_dir), kpis.DailyRegionalRevenue)
    )


def stream_top_customers_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top-spender list over a sliding 30-day window."""
    return cast_decimals_to_double(
        _replay_lines(ShopDataset(spark, data_dir), kpis.TopCustomers)
    )


def stream_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which buyers have become repeat customers, and since when."""
    return _replay_lines(ShopDataset(spark, data_dir), kpis.RepeatCustomers)


def stream_customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each buyer's lifetime value."""
    return cast_decimals_to_double(
        _replay_lines(ShopDataset(spark, data_dir), kpis.CustomerLifetime)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines received, accepted and rejected (by reason) per ingestion date."""
    return _replay_lines(ShopDataset(spark, data_dir), kpis.QualityMonitor)
