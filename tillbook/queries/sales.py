"""Sales analysis queries by product, region and time."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.operators import baskets, products, trends
from tillbook.queries.shop import ShopDataset


def product_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units and revenue per product, sorted by descending revenue."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        products.product_analysis(shop.lines, shop.customers)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each region and assign ABC classes."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        products.classify_products_abc(shop.lines, shop.customers)
    )


def sku_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with confidence and lift."""
    return baskets.pair_affinity(ShopDataset(spark, data_dir).lines)


def frequent_sku_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size: products that are often ordered together."""
    return baskets.frequent_bundles(ShopDataset(spark, data_dir).lines)


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue by month of year, day of week and hour of day."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(trends.seasonal_trends(shop.lines, shop.customers))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, region group, order size and time of day, with all subtotals."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(trends.revenue_cube(shop.lines, shop.customers))


def regional_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per region."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        trends.regional_monthly_growth(shop.lines, shop.customers)
    )


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a region's revenue deviates sharply from its baseline for that weekday."""
    shop = ShopDataset(spark, data_dir)
    return cast_decimals_to_double(
        trends.daily_revenue_anomalies(shop.lines, shop.customers)
    )
