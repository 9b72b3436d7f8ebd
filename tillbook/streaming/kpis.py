"""Streaming jobs that incrementally update KPIs as raw order lines arrive.

Every job pre-aggregates a batch by mobile number before joining to customers, and writes only the
changed rows. These are merged with earlier rows on read, so writes need no lookup.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import MICROS_PER_DAY, add_duration, utc_date, utc_month
from tillbook.functions.numbers import TOTAL_TYPE, coalesce_zero, safe_divide
from tillbook.operators import cleaning, kpis, quality, segments, totals
from tillbook.storage.batch_tables import COMPACT_AFTER, MergeFunction
from tillbook.storage.scratch import checkpoint
from tillbook.streaming.job import (
    ROCKSDB_STATE_SETTINGS,
    SalesJob,
    StreamJob,
    is_new_in_batch,
)

LATE_ARRIVAL_THRESHOLD = timedelta(hours=72)


def sum_by_keys(*keys: str) -> MergeFunction:
    """Return a merge function that sums all non-key columns, which must be counts or amounts."""

    def sum_measures(df: DataFrame) -> DataFrame:
        types = {
            name: "bigint" if dtype == "bigint" else TOTAL_TYPE
            for name, dtype in df.dtypes
        }
        sums = (
            F.sum(name).cast(types[name]).alias(name)
            for name in types
            if name not in keys
        )
        return df.groupBy(*keys).agg(*sums)

    return sum_measures


class MonthlyTrends(SalesJob):
    """Distinct orders and revenue per month. Late lines update their order month, however old."""

    table_name = "monthly_trends"
    keys = ("month",)
    fold = sum_by_keys(*keys)
    settings = ROCKSDB_STATE_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the cleaned line amounts, plus one row per order first seen in its month."""
        month = utc_month(F.col("order_date_time")).alias("month")
        lines = self.clean_lines(stream)
        orders = lines.groupBy(month, "order_id").agg(
            is_new_in_batch().alias("is_new_order")
        )
        amounts = lines.select(month, "mobile_number", "total_amount")
        return orders.filter("is_new_order").unionByName(
            amounts, allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's new orders and revenue to the monthly totals."""
        totals_by_mobile = batch.groupBy("month", "mobile_number").agg(
            F.count("is_new_order").alias("orders"),
            F.sum("total_amount").alias("revenue"),
        )
        increments = (
            totals.scale_by_customer_count(
                totals_by_mobile, self.sharing_customers, ["revenue"]
            )
            .groupBy("month")
            .agg(
                F.sum("orders").alias("total_orders"),
                F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
            )
        )
        self.table.upsert(batch_id, increments)


class DailyRegionalRevenue(SalesJob):
    """Line count and revenue per day and region, with subtotals for late-arriving lines."""

    table_name = "daily_regional_revenue"
    keys = ("order_date", "region")
    fold = sum_by_keys(*keys)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Clean the order lines and flag late arrivals."""
        order_time = F.col("order_date_time")
        is_late = F.col("_ingestion_timestamp") > add_duration(
            order_time, LATE_ARRIVAL_THRESHOLD
        )
        return self.clean_lines(stream).select(
            "mobile_number",
            "order_date_time",
            "total_amount",
            utc_date(order_time).alias("order_date"),
            is_late.alias("is_late"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's line counts and revenue to the daily regional totals."""
        is_late = F.col("is_late")
        increments = (
            totals.silver_totals(batch, self.customers, *self.keys, "is_late")
            .filter(F.col("region").isNotNull())
            .groupBy(*self.keys)
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("revenue").alias("revenue"),
                coalesce_zero(F.sum(F.when(is_late, F.col("line_count")))).alias(
                    "late_lines"
                ),
                coalesce_zero(F.sum(F.when(is_late, F.col("revenue")))).alias(
                    "late_revenue"
                ),
            )
        )
        self.table.upsert(batch_id, increments)


class TopCustomers(SalesJob):
    """Top customers by spend over a 30-day sliding window ending at the latest order seen.

    Spend is pre-aggregated by mobile number and day. Individual lines are also stored, but read
    only for the window's partial first day. The window only advances, so expired daily partitions
    are dropped.
    """

    table_name = "top_customers_30d"
    inputs = ("mobile_number", "order_date_time", "total_amount")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Clean the order lines and select the input columns."""
        return self.clean_lines(stream).select(*self.inputs)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Advance the window, append the batch's in-window rows, and overwrite the ranking."""
        batch = checkpoint(batch)
        end_micros = self._advance_window(batch, batch_id) or 0
        end = F.timestamp_micros(F.lit(end_micros))
        first_day = end_micros // MICROS_PER_DAY - kpis.RECENT_DAYS
        epoch_day = F.unix_date(utc_date(F.col("order_date_time")))
        lines_table, daily_table = (
            self.side_table(name, part=epoch_day, compact_after=COMPACT_AFTER)
            for name in ("recent_lines", "daily_spend")
        )
        recent_lines = kpis.recent_lines(batch, end=end)
        daily_spend = recent_lines.groupBy("mobile_number", epoch_day).agg(
            F.max("order_date_time").alias("order_date_time"),
            F.sum("total_amount").alias("total_amount"),
        )
        for table, df in (
            (lines_table, recent_lines),
            (daily_table, daily_spend.select(*self.inputs)),
        ):
            table.append(
                batch_id, df, keep=lambda partition: int(partition) >= first_day
            )
        full_days = daily_table.read(lambda partition: int(partition) > first_day)
        partial_day = kpis.recent_lines(
            lines_table.read(lambda partition: int(partition) == first_day), end=end
        )
        self.table.replace(
            batch_id, kpis.top_spenders(full_days.union(partial_day), self.customers)
        )

    def _advance_window(self, batch: DataFrame, batch_id: int) -> int | None:
        """Store and return the latest order time seen so far, in epoch microseconds."""
        window_end_table = self.side_table("window_end")
        timestamps = batch.select(F.unix_micros("order_date_time").alias("latest"))
        if window_end_table.exists():
            timestamps = timestamps.unionByName(window_end_table.read())
        window_end_table.replace(
            batch_id, timestamps.agg(F.max("latest").alias("latest"))
        )
        return window_end_table.read().first().latest

    def result(self) -> DataFrame:
        """Return the current top customers, sorted by descending spend."""
        return kpis.sort_by_spend(self.table.read())


def _merge_buyer_versions(versions: DataFrame) -> DataFrame:
    """Merge each buyer's row versions, summing the counts and keeping the two earliest orders."""
    orders = (
        versions.select("mobile_number", F.inline("earliest"))
        .groupBy("mobile_number", "order_id")
        .agg(F.min("time").alias("time"))
    )
    buyer_window = Window.partitionBy("mobile_number").orderBy("time", "order_id")
    earliest_orders = (
        orders.withColumn("order_no", F.row_number().over(buyer_window))
        .filter(F.col("order_no") <= 2)
        .groupBy("mobile_number")
        .agg(
            F.sort_array(F.collect_list(F.struct("time", "order_id"))).alias("earliest")
        )
    )
    return sum_by_keys("mobile_number")(versions.drop("earliest")).join(
        earliest_orders, "mobile_number"
    )


class RepeatCustomers(StreamJob):
    """Buyers with more than one order, and the time each became a repeat customer.

    Each buyer's row stores only an order count and the two earliest orders. Another order can
    displace those only when a new line with an earlier timestamp arrives, so row size stays
    bounded even for high-volume buyers.
    """

    table_name = "buyers"
    keys = ("mobile_number",)
    fold = _merge_buyer_versions
    settings = ROCKSDB_STATE_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Track each order's earliest timestamp; each batch emits the orders with new lines."""
        lines_by_order = self.clean_lines(stream).groupBy("mobile_number", "order_id")
        is_new = is_new_in_batch().cast("long")
        return lines_by_order.agg(
            F.min("order_date_time").alias("time"), is_new.alias("new_orders")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the buyers who have lines in the batch."""
        orders = checkpoint(batch).select(
            "mobile_number",
            F.col("new_orders").alias("number_of_orders"),
            F.array(F.struct("time", "order_id")).alias("earliest"),
        )
        self.table.upsert(batch_id, _merge_buyer_versions(orders))

    def result(self) -> DataFrame:
        """Return the repeat buyers with the timestamps of their first and second orders."""
        repeat_buyers = self.table.read().filter(F.col("number_of_orders") > 1)
        return repeat_buyers.select(
            "mobile_number",
            "number_of_orders",
            F.get("earliest.time", 0).alias("first_order"),
            F.get("earliest.time", 1).alias("repeat_since"),
        )


class CustomerLifetime(SalesJob):
    """Customer lifetime value, computed from one row of running totals per buyer."""

    table_name = "customer_lifetime"
    keys = ("mobile_number",)
    settings = ROCKSDB_STATE_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Maintain running totals per mobile number; each batch emits the updated rows."""
        return totals.aggregate_lines(self.clean_lines(stream), self.keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the changed buyers, scaling their totals to match the silver table."""
        scaled_totals = totals.scale_by_customer_count(
            batch, self.sharing_customers, totals.ADDITIVE_MEASURES
        )
        self.table.upsert(batch_id, segments.select_lifetime_columns(scaled_totals))


class QualityMonitor(StreamJob):
    """Order feed data quality metrics per load date: valid and rejected lines, price warnings."""

    table_name = "feed_health"
    keys = ("load_date",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Maintain running counts per load date; each batch emits the updated rows."""
        reason = F.col("reason")
        is_valid = reason.isNull()
        return (
            cleaning.validate_lines(stream, self.now)
            .groupBy(utc_date(F.col("_ingestion_timestamp")).alias("load_date"))
            .agg(
                F.count("*").alias("received"),
                F.count_if(is_valid).alias("kept"),
                *(
                    F.count_if(reason == name).alias(name)
                    for name in cleaning.REJECTION_REASONS
                ),
                F.count_if(is_valid & quality.has_implausible_price()).alias(
                    "price_warnings"
                ),
                safe_divide(F.count_if(~is_valid), F.count("*")).alias("reject_share"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the metrics for the changed load dates."""
        self.table.upsert(batch_id, batch)
