"""Daily revenue forecast by region."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_date
from tillbook.functions.numbers import coalesce_zero, safe_divide
from tillbook.operators.cleaning import REGIONS, UNKNOWN_REGION
from tillbook.operators.totals import silver_totals
from tillbook.storage.scratch import checkpoint

HALF_LIFE_DAYS = 365
# Added to daily revenue (normalized by the region's mean) to avoid log(0) on days without sales.
LOG_SMOOTHING = 0.2


def regional_revenue_forecast(
    lines: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return forecast, actual and naive baseline revenue per region and day of the period.

    Log daily revenue before the period is regressed on region, weekday, month and a trend, with
    exponentially decaying sample weights. The log transform keeps outlier orders from skewing the
    forecast away from a typical day. The baseline is the daily mean of the month before the period.
    """
    order_date = F.col("order_date")
    revenue = F.col("revenue")
    is_train = order_date < F.lit(start_date)
    weight = F.when(
        is_train, F.pow(0.5, F.datediff(F.lit(start_date), order_date) / HALF_LIFE_DAYS)
    )
    train_end = start_date - timedelta(days=1)
    in_last_month = order_date.between(
        F.lit(train_end.replace(day=1)), F.lit(train_end)
    )
    # Each region has one row per calendar day, so the window partitions are small.
    region_window = Window.partitionBy("region")
    last_month_revenue = coalesce_zero(
        F.sum(F.when(in_last_month, revenue)).over(region_window)
    )
    series = _daily_series(lines, customers, start_date, end_date).withColumns(
        {
            "weight": weight,
            "level": F.avg(F.when(is_train, revenue.cast("double"))).over(
                region_window
            ),
            "baseline_revenue": safe_divide(last_month_revenue, F.lit(train_end.day)),
            "features": _build_features(order_date, start_date),
        }
    )
    series = checkpoint(series)
    train_df = series.filter(is_train).withColumn(
        "label", F.log(revenue / F.col("level") + LOG_SMOOTHING)
    )
    forecast_df = series.filter(~is_train)
    if train_count := train_df.count():
        regression = LinearRegression(
            weightCol="weight", regParam=1 / train_count, solver="normal"
        )
        forecast_df = regression.fit(train_df).transform(forecast_df)
    else:
        forecast_df = forecast_df.withColumn("prediction", F.lit(0.0))
    normalized_forecast = F.greatest(F.exp("prediction") - LOG_SMOOTHING, F.lit(0.0))
    return forecast_df.select(
        "region",
        order_date,
        revenue.alias("actual_revenue"),
        "baseline_revenue",
        (normalized_forecast * F.col("level")).alias("forecast_revenue"),
    )


def _daily_series(
    lines: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return zero-filled daily revenue from each region's first sale through `end_date`.

    Regions with no sales before `start_date` are excluded.
    """
    dated_lines = lines.withColumn("order_date", utc_date(F.col("order_date_time")))
    totals = silver_totals(dated_lines, customers, "region", "order_date").dropna(
        subset=["region"]
    )
    sales = checkpoint(totals.select("region", "order_date", "revenue"))
    return (
        sales.filter(F.col("order_date") < F.lit(start_date))
        .groupBy("region")
        .agg(F.sequence(F.min("order_date"), F.lit(end_date)).alias("days"))
        .select("region", F.explode("days").alias("order_date"))
        .join(sales, ["region", "order_date"], "left")
        .withColumn("revenue", coalesce_zero("revenue"))
    )


def _build_features(order_date: Column, start_date: date) -> Column:
    one_hot_flags = [
        *(F.col("region") == region for region in (*REGIONS, UNKNOWN_REGION)),
        *(F.weekday(order_date) == weekday for weekday in range(7)),
        *(F.month(order_date) == month for month in range(1, 13)),
    ]
    # The trend adjusts history to the current level. It is not extrapolated into the forecast.
    age_in_years = F.greatest(F.datediff(F.lit(start_date), order_date), F.lit(1)) / 365
    return array_to_vector(
        F.array(*(flag.cast("double") for flag in one_hot_flags), age_in_years)
    )
