"""Ingestion jobs for CSV and XML source files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import audits, profiling
from tillbook.plans import bronze
from tillbook.queries.shop import RUN_TIME, ShopDataset
from tillbook.scaling.joins import union_all
from tillbook.sources.deliveries import (
    CUSTOMER_FEED,
    EXTRA_FIELDS,
    ORDER_FEED,
    Feed,
    file_verdicts,
    parse_deliveries,
)


def _ingest(shop: ShopDataset, table_name: str, feed: Feed) -> DataFrame:
    draft = shop.new_store().begin(bronze.LAYER, RUN_TIME)
    bronze.ingest_feed(draft, shop.table(table_name), feed)
    return draft.commit().table(feed.dataset).drop(EXTRA_FIELDS)


def bronze_customers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid customer CSV files into bronze and return the stored records."""
    return _ingest(ShopDataset(spark, data_dir), "customer_csv_files", CUSTOMER_FEED)


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid order XML files into bronze and return the stored records."""
    return _ingest(ShopDataset(spark, data_dir), "order_xml_files", ORDER_FEED)


def bronze_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze layer and report the ingestion status of every source file."""
    shop = ShopDataset(spark, data_dir)
    snapshot = bronze.run_bronze(shop.new_store(), shop.deliveries, RUN_TIME)
    report = bronze.delivery_report(snapshot)
    return report.select(
        "dataset", "file_name", "status", "missing_columns", "records_ingested"
    )


def _inspect_feeds(
    shop: ShopDataset, inspect: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    feeds = zip(shop.deliveries, (CUSTOMER_FEED, ORDER_FEED))
    return union_all(
        inspect(parse_deliveries(files, feed), feed) for files, feed in feeds
    )


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion to report which files would be rejected and why. Nothing is written."""
    return _inspect_feeds(ShopDataset(spark, data_dir), file_verdicts)


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source column's number of name variants and when it was first and last seen."""
    return _inspect_feeds(ShopDataset(spark, data_dir), profiling.schema_drift)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw column name in the source files with its normalized name."""
    return _inspect_feeds(ShopDataset(spark, data_dir), profiling.column_spellings)


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under a new name, whose records are double-counted."""
    return union_all(
        audits.find_duplicate_files(files).select(F.lit(dataset).alias("dataset"), "*")
        for dataset, files in ShopDataset(spark, data_dir).deliveries._asdict().items()
    )


def parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables as a bronze snapshot, then read it back and profile every column."""
    shop = ShopDataset(spark, data_dir)
    snapshot = bronze.write_bronze(
        shop.new_store(), shop.raw_customers, shop.raw_lines, RUN_TIME
    )
    return profiling.column_totals(
        {name: snapshot.table(name) for name in snapshot.table_names}
    )
