"""Incrementally maintained tables. Every batch load is idempotent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import cleaning, enrichment, history, kpis
from tillbook.plans.orders_table import SilverOrdersTable
from tillbook.schema import CUSTOMER_FIELDS
from tillbook.storage.batch_tables import BatchTable, KeyedTable
from tillbook.storage.scratch import materialize


def append_orders(
    table: BatchTable,
    batch_id: int,
    raw_lines: DataFrame,
    customers: DataFrame,
    run_time: datetime,
) -> None:
    """Clean a batch of raw order lines, enrich it with silver customers and append it to silver."""
    lines = cleaning.clean_orders(raw_lines, run_time)
    table.append(batch_id, enrichment.enrich_orders(lines, customers, run_time))


class MonthlyTrendsTable:
    """The monthly trends KPI, refreshed incrementally for the months affected by each batch.

    Distinct order counts are not additive across batches, so each batch's order IDs and revenue
    are stored alongside the KPI, partitioned by month. A refresh reads only affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._orders = BatchTable(spark, f"{folder}/orders", part=F.col("month"))
        self._months = KeyedTable(spark, f"{folder}/monthly_trends", ["month"])

    def refresh(self, batch_id: int, lines: DataFrame, customers: DataFrame) -> None:
        """Merge a batch of order lines, including late-arriving ones, into the stored KPI."""
        if self._months.is_loaded(batch_id):
            return
        summary = materialize(kpis.orders_and_spend(lines), "orders_and_spend")
        orders = summary.select("month", "order_id").dropna()
        revenue = kpis.weighted_monthly_trends(
            summary.filter(F.col("order_id").isNull()), customers
        )
        batch = orders.unionByName(
            revenue.drop("total_orders"), allowMissingColumns=True
        )
        self._orders.append(batch_id, batch)
        affected_months = {
            month for (month,) in summary.select("month").distinct().collect()
        }
        totals = (
            self._orders.read(affected_months.__contains__)
            .groupBy("month")
            .agg(
                F.count_distinct("order_id").alias("total_orders"),
                F.sum("total_revenue").alias("total_revenue"),
            )
        )
        self._months.upsert(batch_id, totals)

    def read(self) -> DataFrame:
        """Return the current KPI rows."""
        return self._months.read()

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return the KPI with each month's revenue before `batch_id` and its `action` since."""
        previous_revenue = F.col("previous_revenue")
        before = self._months.read(before=batch_id).select(
            "month", F.col("total_revenue").alias("previous_revenue")
        )
        # Amounts are positive, so any added line changes its month's revenue.
        action = (
            F.when(previous_revenue.isNull(), "inserted")
            .when(previous_revenue != F.col("total_revenue"), "updated")
            .otherwise("unchanged")
        )
        return self.read().join(before, "month", "left").withColumn("action", action)


class CustomerTable:
    """The latest record for each customer by export time, regardless of arrival order."""

    _REGISTER_BATCH = -1

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, folder, ["customer_id"], newest_by=history.UPDATE_ORDER_COLUMNS
        )

    def start_from(self, customers: DataFrame) -> None:
        """Write the cleaned customers as the initial load. No-op if already initialized."""
        null_update_columns = {
            "exported_at": F.lit(None).cast("timestamp"),
            "update_no": F.lit(None).cast("long"),
        }
        initial_customers = customers.select(*CUSTOMER_FIELDS).withColumns(
            null_update_columns
        )
        self.table.upsert(self._REGISTER_BATCH, initial_customers)

    def merge(self, batch_id: int, raw_updates: DataFrame) -> None:
        """Upsert a batch of updates. The cost scales with the batch size, not the table size."""
        updates = history.clean_updates(raw_updates)
        self.table.upsert(batch_id, history.get_latest_updates(updates, "customer_id"))

    def read(self) -> DataFrame:
        """Return current customers with the export time and number of their latest update."""
        return self.table.read()

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return customers with the net upsert `action` of `batch_id` and all later batches."""
        return history.classify_upsert_actions(
            self.table.read(before=batch_id), self.read()
        )


def apply_customer_updates(
    customers: CustomerTable,
    orders: SilverOrdersTable,
    batch_id: int,
    raw_updates: DataFrame,
) -> DataFrame:
    """Upsert customer updates, restate their order lines and return the changed mobile numbers.

    `batch_id` must be higher than any batch ID that either table has seen. After a failure, retry
    with the same ID.
    """
    customers.merge(batch_id, raw_updates)
    before, after = (
        materialize(df.withColumns(enrichment.customer_features()), "customers")
        for df in (customers.table.read(before=batch_id), customers.read())
    )
    orders.restate(batch_id, before, after)
    return history.changed_numbers(before, after).select("mobile_number")
