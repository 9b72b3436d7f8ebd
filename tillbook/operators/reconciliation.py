"""Reconciliation of the DataFrame and SQL KPI implementations, and table control totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import TOTAL_TYPE, coalesce_zero
from tillbook.operators.kpis import Kpis
from tillbook.scaling.joins import union_all

_STACKED_TYPES = {"label": "string", "order_count": "bigint", "amount": TOTAL_TYPE}
# Source columns of each KPI that map to `label`, `order_count` and `amount`.
_STACKED_SOURCES = {
    "repeat_customers": ("customer_name", "number_of_orders", None),
    "monthly_trends": ("month", "total_orders", "total_revenue"),
    "regional_revenue": ("region", None, "regional_revenue"),
    "top_customers_30d": ("customer_name", None, "recent_spend"),
}


def stack_kpis(kpis: Kpis) -> DataFrame:
    """Union all four KPIs into one table with schema (kpi, label, order_count, amount)."""
    return union_all(
        _to_stacked_schema(kpi_name, df) for kpi_name, df in kpis._asdict().items()
    )


def _to_stacked_schema(kpi_name: str, df: DataFrame) -> DataFrame:
    columns = (
        (F.col(source) if source else F.lit(None)).cast(data_type).alias(name)
        for source, (name, data_type) in zip(
            _STACKED_SOURCES[kpi_name], _STACKED_TYPES.items()
        )
    )
    return df.select(F.lit(kpi_name).alias("kpi"), *columns)


def kpi_summary(kpis: Kpis) -> DataFrame:
    """Return each KPI's row count and whether it is non-empty."""
    counts = union_all(
        df.agg(F.lit(kpi_name).alias("kpi"), F.count("*").alias("records_count"))
        for kpi_name, df in kpis._asdict().items()
    )
    return counts.withColumn("data_available", F.col("records_count") > 0)


def compare_row_counts(memory_kpis: Kpis, sql_kpis: Kpis) -> DataFrame:
    """Return each KPI's row count in both implementations and whether the counts match."""
    aligned = _align_counts(
        kpi_summary(memory_kpis), kpi_summary(sql_kpis), ["kpi"], "records_count"
    )
    counts_match = F.col("memory_rows") == F.col("sql_rows")
    return aligned.withColumn(
        "status", F.when(counts_match, "CONSISTENT").otherwise("INCONSISTENT")
    )


def compare_values(memory_kpis: Kpis, sql_kpis: Kpis) -> DataFrame:
    """Return the distinct KPI rows whose occurrence counts differ between the implementations."""
    memory_df, sql_df = (
        stack_kpis(kpis).withColumn("rows", F.lit(1))
        for kpis in (memory_kpis, sql_kpis)
    )
    aligned = _align_counts(memory_df, sql_df, ["kpi", *_STACKED_TYPES], "rows")
    return aligned.filter(F.col("memory_rows") != F.col("sql_rows"))


def _align_counts(
    memory_df: DataFrame, sql_df: DataFrame, keys: list[str], count_column: str
) -> DataFrame:
    """Sum a count per key on each side. Unlike a join, null keys match and duplicates collapse."""
    combined = memory_df.withColumnRenamed(count_column, "memory_rows").unionByName(
        sql_df.withColumnRenamed(count_column, "sql_rows"), allowMissingColumns=True
    )
    sums = (
        coalesce_zero(F.sum(column)).alias(column)
        for column in ("memory_rows", "sql_rows")
    )
    return combined.groupBy(*keys).agg(*sums)


def control_totals(
    tables: Mapping[str, DataFrame], measure_columns: Mapping[str, str]
) -> DataFrame:
    """Return each table's row count and the exact sum of its measure column."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("records_count"),
            (F.count("*") > 0).alias("data_available"),
            coalesce_zero(F.sum(F.col(measure_columns[name]).cast(TOTAL_TYPE))).alias(
                "control_total"
            ),
        )
        for name, df in tables.items()
    )
