"""Access to the shop's raw tables and the cleaned tables that most queries build on."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, enrichment, history, kpis, orders
from tillbook.operators.sql_kpis import SilverTables
from tillbook.plans import silver
from tillbook.plans.bronze import Deliveries
from tillbook.schema import ORDER_MONTH
from tillbook.session import run_concurrently
from tillbook.sources.tables import read_in_small_splits, read_table
from tillbook.storage.scratch import materialize, new_scratch_path
from tillbook.storage.snapshots import Snapshot, SnapshotStore

# Fixed as-of time, so that query results do not depend on the current date.
RUN_TIME = datetime(2026, 1, 5, tzinfo=UTC)


@dataclass
class ShopDataset:
    """The tables in `data_dir`. Properties expose lazy DataFrames; only methods write data."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read one of the raw tables in `schema.TABLE_SCHEMAS`."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw_customers(self) -> DataFrame:
        """The raw customer records."""
        return read_in_small_splits(self.spark, self.data_dir, "raw_customers")

    @cached_property
    def raw_lines(self) -> DataFrame:
        """The raw order lines."""
        return read_in_small_splits(self.spark, self.data_dir, "raw_order_lines")

    @cached_property
    def deliveries(self) -> Deliveries:
        """The customer CSV and order XML source files."""
        return Deliveries(
            self.table("customer_csv_files"), self.table("order_xml_files")
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The cleaned customers."""
        return cleaning.clean_customers(self.raw_customers)

    @cached_property
    def lines(self) -> DataFrame:
        """The cleaned order lines."""
        return cleaning.clean_orders(self.raw_lines, RUN_TIME)

    @cached_property
    def lines_with_load_time(self) -> DataFrame:
        """The cleaned order lines, with `_ingestion_timestamp` retained."""
        return cleaning.clean_orders(
            self.raw_lines, RUN_TIME, keep=["_ingestion_timestamp"]
        )

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order with an identified buyer."""
        return orders.get_orders_with_buyer(self.lines)

    @cached_property
    def updates(self) -> DataFrame:
        """The cleaned customer updates."""
        return history.clean_updates(self.table("customer_updates"))

    @cached_property
    def silver_customers(self) -> DataFrame:
        """The silver customer table."""
        return enrichment.enrich_customers(self.customers, RUN_TIME)

    @cached_property
    def busy_numbers(self) -> list[str]:
        """Hot keys: mobile numbers with too many lines for one task. Scans only that column."""
        return enrichment.busy_numbers(self.raw_lines)

    @cached_property
    def silver(self) -> SilverTables:
        """The silver customer and order tables."""
        customers = self.silver_customers
        lines = enrichment.enrich_orders(
            self.lines, customers, RUN_TIME, busy=self.busy_numbers
        )
        return SilverTables(customers, lines)

    def stored_sales(self) -> tuple[DataFrame, DataFrame]:
        """Materialize the cleaned lines and customers for queries that read them more than once.

        Lines are ingested in roughly chronological order, so partitioning by month needs no shuffle.
        """
        month_columns = {
            name: enrichment.calendar_features()[name] for name in ORDER_MONTH
        }
        lines = self.lines.select(*kpis.KPI_INPUT_COLUMNS).withColumns(month_columns)
        customers = self.customers
        return tuple(
            run_concurrently(
                self.spark,
                lambda: materialize(lines, "lines", ORDER_MONTH),
                lambda: materialize(customers, "customers"),
            )
        )

    def new_store(self) -> SnapshotStore:
        """Create an empty snapshot store for run output."""
        return SnapshotStore(self.spark, new_scratch_path(self.spark, "runs"))

    def store_silver(self, store: SnapshotStore | None = None) -> Snapshot:
        """Write both silver tables, skipping the data quality checks."""
        store = store or self.new_store()
        raw_tables = self.raw_customers, self.raw_lines
        return silver.build_silver(store, *raw_tables, RUN_TIME, validate=False)
