"""Revenue trends: seasonality, growth, daily anomalies and the dashboard cube.

The time-series windows run over daily or monthly totals per region, so their partition sizes are
bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import dates
from tillbook.functions.numbers import coalesce_zero, safe_divide
from tillbook.operators.enrichment import line_features, region_group
from tillbook.operators.totals import (
    ALL,
    WEIGHT_COLUMN,
    UNMATCHED,
    silver_totals,
    weighted_lines,
    weighted_sum,
)
from tillbook.storage.scratch import checkpoint

SEASONAL_DIMENSIONS = ("month", "day_of_week", "hour_of_day")
BASELINE_WEEKS = 8
ANOMALY_FACTOR = 2


def seasonal_totals(
    lines: DataFrame, customers: DataFrame, *dimensions: str
) -> DataFrame:
    """Aggregate line count and revenue by any of the `SEASONAL_DIMENSIONS`, across all years."""
    order_time = F.col("order_date_time")
    date = dates.utc_date(order_time)
    seasonal_cols = dict(
        zip(
            SEASONAL_DIMENSIONS,
            (F.month(date), dates.weekday_name(date), dates.utc_hour(order_time)),
        )
    )
    totals = silver_totals(lines.withColumns(seasonal_cols), customers, *dimensions)
    return totals.select(
        *dimensions, "line_count", F.col("revenue").alias("total_amount")
    )


def seasonal_trends(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate line count and revenue per seasonal `dimension` and `bucket`, in a single scan."""
    measures = ["line_count", "total_amount"]
    return (
        seasonal_totals(lines, customers, *SEASONAL_DIMENSIONS)
        .withColumns({name: F.col(name).cast("string") for name in SEASONAL_DIMENSIONS})
        .unpivot(measures, list(SEASONAL_DIMENSIONS), "dimension", "bucket")
        .groupBy("dimension", "bucket")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def regional_series(
    lines: DataFrame, customers: DataFrame, period: Column
) -> DataFrame:
    """Compute `revenue` per region and integer `period`, filling periods without sales with 0.

    Every region's series spans the first to the last period with sales in any region.
    """
    totals = silver_totals(
        lines.withColumn("period", period), customers, "region", "period"
    )
    sales = checkpoint(
        totals.dropna(subset=["region"]).select("region", "period", "revenue")
    )
    periods = sales.agg(F.sequence(F.min("period"), F.max("period"))).scalar()
    region_periods = sales.select("region").distinct().withColumn("periods", periods)
    return (
        region_periods.select("region", F.explode("periods").alias("period"))
        .join(sales, ["region", "period"], "left")
        .withColumn("revenue", coalesce_zero("revenue"))
    )


def regional_monthly_growth(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly revenue per region, with MoM and YoY ratios, YTD total and revenue share."""
    month = dates.month_number(dates.utc_date(F.col("order_date_time")))
    revenue = F.col("revenue")
    month_start = dates.month_start(F.col("period"))
    region_window = Window.partitionBy("region").orderBy("period")
    ytd_window = Window.partitionBy("region", F.year(month_start)).orderBy("period")
    return regional_series(lines, customers, month).select(
        "region",
        dates.month_key(month_start).alias("month"),
        "revenue",
        safe_divide(revenue, F.lag(revenue, 1).over(region_window)).alias(
            "month_ratio"
        ),
        safe_divide(revenue, F.lag(revenue, 12).over(region_window)).alias(
            "year_ratio"
        ),
        F.sum(revenue).over(ytd_window).alias("year_to_date"),
        safe_divide(revenue, F.sum(revenue).over(Window.partitionBy("period"))).alias(
            "region_share"
        ),
    )


def daily_revenue_anomalies(
    lines: DataFrame,
    customers: DataFrame,
    weeks: int = BASELINE_WEEKS,
    factor: int = ANOMALY_FACTOR,
) -> DataFrame:
    """Flag days when a region's revenue is above or below its baseline by more than `factor` times.

    The baseline is the median revenue for the same weekday over the preceding `weeks`.
    """
    day = F.unix_date(dates.utc_date(F.col("order_date_time")))
    weekday_window = Window.partitionBy("region", F.pmod("period", 7)).orderBy("period")
    prior_revenues = F.sort_array(
        F.collect_list("revenue").over(weekday_window.rowsBetween(-weeks, -1))
    )
    # Use twice the median to avoid division and keep the comparisons below exact.
    middle_sum = F.col("earlier")[(weeks - 1) // 2] + F.col("earlier")[weeks // 2]
    twice_baseline = F.when(F.size("earlier") == weeks, middle_sum)
    twice_revenue = F.col("revenue") * 2
    flag = (
        F.when(twice_revenue > twice_baseline * factor, "high")
        .when(twice_revenue * factor < twice_baseline, "low")
        .otherwise("normal")
    )
    return (
        regional_series(lines, customers, day)
        .withColumn("earlier", prior_revenues)
        .select(
            "region",
            F.date_from_unix_date("period").alias("order_date"),
            "revenue",
            safe_divide(twice_baseline, F.lit(2)).alias("usual_revenue"),
            F.when(twice_baseline > 0, flag).alias("flag"),
        )
    )


def revenue_cube(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Cube lines, distinct orders and revenue by month, region group, order size and time of day.

    All subtotals are included, with rolled-up dimensions labelled ALL. Nearly every order falls
    in a single cell, and those orders are pre-counted per cell. Only the IDs of multi-cell orders
    go through the cube's 16x row expansion.
    """
    features = line_features()
    dimensions = {
        "month": dates.utc_month(F.col("order_date_time")),
        "region_group": F.coalesce(region_group(F.col("region")), F.lit(UNMATCHED)),
        "order_size_category": features["order_size_category"],
        "time_of_day": features["time_of_day"],
    }
    order_cells = (
        weighted_lines(lines, customers, by_region=True)
        .withColumns(dimensions)
        .groupBy("order_id", *dimensions)
        .agg(
            F.sum(WEIGHT_COLUMN).alias("lines"),
            weighted_sum("total_amount").alias("revenue"),
        )
    )
    is_multi_cell = F.count("*").over(Window.partitionBy("order_id")) > 1
    cells = (
        order_cells.withColumn("spread_order", F.when(is_multi_cell, F.col("order_id")))
        .groupBy("spread_order", *dimensions)
        .agg(
            F.sum("lines").alias("lines"),
            F.count_if(F.col("spread_order").isNull()).alias("whole_orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        cells.cube(*dimensions)
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum("whole_orders") + F.count_distinct("spread_order")).alias(
                "total_orders"
            ),
            F.sum("revenue").alias("total_revenue"),
        )
        .fillna(ALL, list(dimensions))
    )
