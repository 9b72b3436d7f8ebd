"""Incrementally update bronze, silver and the four KPIs as customer and order files arrive."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_month
from tillbook.operators import cleaning, enrichment, kpis, reconciliation, totals
from tillbook.plans import silver
from tillbook.plans.orders_table import SilverOrdersTable
from tillbook.scaling.joins import union_all
from tillbook.session import run_concurrently
from tillbook.sources.deliveries import CUSTOMER_FEED, ORDER_FEED, Feed
from tillbook.storage.batch_tables import KeyedTable
from tillbook.storage.scratch import materialize
from tillbook.streaming.arrivals import parse_order_lines
from tillbook.streaming.job import (
    BATCH_TIME,
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    is_new_in_batch,
)
from tillbook.streaming.kpis import TopCustomers, sum_by_keys
from tillbook.streaming.loading import FileIngest

_POSITION_COLUMNS = ("_source_file", CUSTOMER_FEED.index_column)


def union_feeds(customer_files: DataFrame, order_files: DataFrame) -> DataFrame:
    """Union the customer and order files (streaming or static), tagging each with its `dataset`."""
    return union_all(
        files.withColumn("dataset", F.lit(feed.dataset))
        for files, feed in ((customer_files, CUSTOMER_FEED), (order_files, ORDER_FEED))
    )


@dataclass
class FilesToGold(StreamJob):
    """Build all layers from a `union_feeds` stream; the result is in the `stack_kpis` format.

    Customers may arrive after their order lines. The stored lines for their mobile numbers are
    then restated: the previous revenue is retracted and the corrected revenue is added. Every
    batch reads all customers and buyers, but reads stored lines only if it contains customers.
    """

    table_name = "kpis"
    settings = ROCKSDB_STATE_SETTINGS

    def __post_init__(self) -> None:
        self.bronze = {
            feed: FileIngest(self.spark, f"{self.folder}/{feed.dataset}", feed)
            for feed in (CUSTOMER_FEED, ORDER_FEED)
        }
        self.silver_orders = SilverOrdersTable(
            self.spark, f"{self.folder}/silver_orders"
        )
        deduplicate = partial(
            cleaning.keep_first, key="customer_id", order_by=_POSITION_COLUMNS
        )
        self._customers, self._sales, self._buyers = (
            KeyedTable(
                self.spark,
                f"{self.folder}/{name}",
                keys,
                fold=merge_fn or sum_by_keys(*keys),
            )
            for name, keys, merge_fn in (
                ("silver_customers", ["customer_id"], deduplicate),
                ("sales", ["month", "region"], None),
                ("buyers", ["mobile_number"], None),
            )
        )

    def silver_customers(self, before_batch_id: int | None = None) -> DataFrame:
        """Return the current silver customers, or the snapshot just before the given batch."""
        return self._customers.read(before_batch_id).drop(*_POSITION_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the files, plus a row per order first seen for its month or mobile number."""
        raw_lines = parse_order_lines(
            stream.filter(F.col("dataset") == ORDER_FEED.dataset)
        )
        lines = self.clean_lines(
            raw_lines.withColumn(BATCH_TIME, F.current_timestamp())
        )
        keys_by_scope = F.create_map(
            *(F.lit("month"), utc_month(F.col("order_date_time"))),
            *(F.lit("mobile_number"), F.col("mobile_number")),
        )
        orders = (
            lines.select(
                F.explode(keys_by_scope).alias("scope", "key"), "order_id", BATCH_TIME
            )
            .groupBy("scope", "key", "order_id")
            .agg(is_new_in_batch().alias("is_new"))
        )
        return stream.unionByName(orders.filter("is_new"), allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process the new files through the bronze, silver and gold layers."""
        batch = materialize(batch, "arrivals")
        now = self.run_time or _get_batch_start_time(batch)
        new_customers, lines = run_concurrently(
            self.spark,
            partial(self._load_customers, batch, batch_id, now),
            partial(self._load_lines, batch, batch_id, now),
        )
        customers = materialize(self.silver_customers(), "silver_customers")
        deltas = [
            _count_new_orders(batch, "month"),
            _aggregate_sales_deltas(lines, customers),
        ]
        # Silver uses two commits per batch: restate existing lines, then append the new ones.
        if batch_id > 0 and not new_customers.isEmpty():
            old_customers = materialize(
                self.silver_customers(batch_id), "silver_customers"
            )
            restated = self.silver_orders.restate(
                2 * batch_id - 1, old_customers, customers
            )
            deltas += [
                _aggregate_sales_deltas(restated, old_customers, sign=-1),
                _aggregate_sales_deltas(restated, customers),
            ]
        sales = deltas[0].unionByName(union_all(deltas[1:]), allowMissingColumns=True)
        orders = enrichment.enrich_orders(lines, customers, now)
        top_customers_job = TopCustomers(self.spark, f"{self.folder}/top", customers)
        run_concurrently(
            self.spark,
            partial(self.silver_orders.append, 2 * batch_id, orders),
            partial(
                self._sales.upsert, batch_id, sum_by_keys(*self._sales.keys)(sales)
            ),
            partial(
                self._buyers.upsert, batch_id, _count_new_orders(batch, "mobile_number")
            ),
            partial(
                top_customers_job.write_batch,
                lines.select(*TopCustomers.inputs),
                batch_id,
            ),
        )
        self.table.replace(
            batch_id,
            reconciliation.stack_kpis(
                self._kpis(customers, top_customers_job.result())
            ),
        )

    def _ingest(self, batch: DataFrame, batch_id: int, feed: Feed) -> DataFrame:
        self.bronze[feed].write_batch(
            batch.filter(F.col("dataset") == feed.dataset), batch_id
        )
        return self.bronze[feed].table.read_last_batch()

    def _load_customers(
        self, batch: DataFrame, batch_id: int, now: datetime
    ) -> DataFrame:
        raw_customers = silver.flatten_bronze_customers(
            self._ingest(batch, batch_id, CUSTOMER_FEED)
        )
        cleaned_customers = cleaning.clean_customers(raw_customers, keep_order=True)
        self._customers.upsert(
            batch_id, enrichment.enrich_customers(cleaned_customers, now)
        )
        return raw_customers

    def _load_lines(self, batch: DataFrame, batch_id: int, now: datetime) -> DataFrame:
        raw_lines = silver.flatten_bronze_lines(
            self._ingest(batch, batch_id, ORDER_FEED)
        )
        return materialize(cleaning.clean_orders(raw_lines, now), "cleaned_lines")

    def _kpis(self, customers: DataFrame, top_customers: DataFrame) -> kpis.Kpis:
        sales = self._sales.read()
        buyers = self._buyers.read()
        return kpis.Kpis(
            kpis.build_repeat_customers(
                buyers.withColumnRenamed("orders", "number_of_orders"), customers
            ),
            sales.groupBy("month").agg(
                F.sum("orders").alias("total_orders"),
                F.sum("revenue").alias("total_revenue"),
            ),
            kpis.rank_regions(sales.filter(F.col("line_count") > 0)),
            top_customers,
        )


def _get_batch_start_time(batch: DataFrame) -> datetime:
    """Return the batch start time, or the current time for an empty batch, where it is unused."""
    timestamps = (
        batch.select(BATCH_TIME).dropna().limit(1).toArrow()[BATCH_TIME].to_pylist()
    )
    return timestamps[0] if timestamps else datetime.now(UTC)


def _count_new_orders(batch: DataFrame, scope: str) -> DataFrame:
    orders_by_key = batch.filter(F.col("scope") == scope).groupBy(
        F.col("key").alias(scope)
    )
    return orders_by_key.agg(F.count("*").alias("orders"))


def _aggregate_sales_deltas(
    lines: DataFrame, customers: DataFrame, sign: int = 1
) -> DataFrame:
    """Return signed sales deltas per month and region for the lines joined to these customers."""
    lines_with_month = lines.select(
        *kpis.KPI_INPUT_COLUMNS, utc_month(F.col("order_date_time")).alias("month")
    )
    measures = ((sign * F.col(name)).alias(name) for name in totals.ADDITIVE_MEASURES)
    sales_totals = totals.silver_totals(lines_with_month, customers, "month", "region")
    return sales_totals.select("month", "region", *measures)
