"""Business report generation in text and JSON formats.

The report lists every repeat customer, so it grows with the data. Both formats are therefore built
and written by Spark, as directories of part files.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import as_utc
from tillbook.functions.numbers import (
    TOTAL_TYPE,
    cast_decimals_to_double,
    format_currency,
)
from tillbook.operators.kpis import RECENT_DAYS, Kpis, executive_summary, row_count
from tillbook.scaling.joins import union_all
from tillbook.scaling.windows import apply_window_functions, running_sum, slice_groups
from tillbook.storage.snapshots import format_run_id

# Separator lines for the text report's header, footer and section titles.
REPORT_SEPARATOR = "=" * 60
SECTION_SEPARATOR = "-" * 30
UNKNOWN_CUSTOMER_NAME = "Unknown"

JSON_RECORD_SCHEMA = (
    "section string, report_date timestamp, customer_name string, month string, region string, "
    "number_of_orders bigint, total_orders bigint, total_revenue double, regional_revenue double, "
    "recent_spend double, repeat_customers bigint, regions_covered bigint"
)


class _ReportSection(NamedTuple):
    """A block of report lines, one per KPI row, sorted by ascending `rank` and then by text."""

    rows: DataFrame
    line: Column
    rank: Column


def _text_layout(
    kpis: Kpis, run_time: datetime
) -> Sequence[str | Column | _ReportSection]:
    """Return the elements of the text report in display order.

    Column elements are evaluated against the executive summary and omitted when null.
    """
    customer_name = F.coalesce("customer_name", F.lit(UNKNOWN_CUSTOMER_NAME))

    def format_entry(label: Column | str, value: Column) -> Column:
        return F.format_string("- %s: %s", label, value)

    def format_amount(column: str) -> Column:
        return format_currency(F.col(column))

    def build_section(
        title: str, *body: Column | _ReportSection
    ) -> list[str | Column | _ReportSection]:
        return [title, SECTION_SEPARATOR, *body, ""]

    orders_text = F.format_string("%d orders", "number_of_orders")
    monthly_text = F.format_string(
        "%d orders, %s", "total_orders", format_amount("total_revenue")
    )
    region_entry = format_entry("region", format_amount("regional_revenue"))
    spender_entry = format_entry(customer_name, format_amount("recent_spend"))
    return [
        *(REPORT_SEPARATOR, "BUSINESS REPORT", REPORT_SEPARATOR),
        *(f"Date: {as_utc(run_time):%Y-%m-%d %H:%M:%S}", ""),
        *build_section(
            "EXECUTIVE SUMMARY",
            F.format_string("Total Revenue: %s", format_amount("total_revenue")),
            F.format_string("Total Orders: %d", "total_orders"),
            F.format_string("Repeat Customers: %d", "repeat_customers"),
            F.format_string("Regions: %d", "regions_covered"),
        ),
        *build_section(
            "REPEAT CUSTOMERS",
            _ReportSection(
                kpis.repeat_customers,
                format_entry(customer_name, orders_text),
                -F.col("number_of_orders"),
            ),
            F.when(F.col("repeat_customers") == 0, "No repeat customers"),
        ),
        *build_section(
            "MONTHLY TRENDS",
            _ReportSection(
                kpis.monthly_trends, format_entry("month", monthly_text), F.lit(0)
            ),
        ),
        *build_section(
            "REGIONAL PERFORMANCE",
            _ReportSection(
                kpis.regional_revenue, region_entry, -F.col("regional_revenue")
            ),
        ),
        *build_section(
            f"TOP CUSTOMERS ({RECENT_DAYS} DAYS)",
            _ReportSection(
                kpis.top_customers_30d, spender_entry, -F.col("recent_spend")
            ),
            F.when(
                row_count(kpis.top_customers_30d) == 0, "No recent customer activity"
            ),
        ),
        *(REPORT_SEPARATOR, "End of Report", REPORT_SEPARATOR),
    ]


def _build_report_lines(kpis: Kpis, run_time: datetime) -> DataFrame:
    """Return every report line with its layout index (`place`) and `rank` within that element."""

    def build_line_columns(
        layout_index: int, rank: Column, line: Column
    ) -> list[Column]:
        return [
            F.lit(layout_index).alias("place"),
            rank.cast(TOTAL_TYPE).alias("rank"),
            line.alias("line"),
        ]

    single_lines, section_dfs = [], []
    for layout_index, element in enumerate(_text_layout(kpis, run_time)):
        if isinstance(element, _ReportSection):
            section_dfs.append(
                element.rows.select(
                    *build_line_columns(layout_index, element.rank, element.line)
                )
            )
        else:
            single_lines.append(
                F.struct(*build_line_columns(layout_index, F.lit(0), F.lit(element)))
            )
    single_lines_df = executive_summary(kpis).select(
        F.array(*single_lines).alias("lines")
    )
    return union_all(
        [
            single_lines_df.select(F.inline("lines")).dropna(subset=["line"]),
            *section_dfs,
        ]
    )


def write_text_report(kpis: Kpis, folder: str, run_time: datetime) -> DataFrame:
    """Write the text report from materialized KPIs and return it as (line_no, line) rows.

    Concatenating the part files in filename order yields the full report.
    """
    lines = _build_report_lines(kpis, run_time).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    # `copy` breaks ties so identical lines (e.g. unnamed customers) can span slices, avoiding skew.
    sorted_lines = slice_groups(lines, [], ["place", "rank", "line", "copy"])
    sorted_lines.select("line").write.text(report_path(folder, run_time, "txt"))
    numbered_lines = apply_window_functions(
        sorted_lines, [], line_no=running_sum(F.lit(1))
    )
    return numbered_lines.select("line_no", "line").orderBy("line_no")


def write_json_report(kpis: Kpis, folder: str, run_time: datetime) -> None:
    """Write the report as JSON Lines: one record for the summary and one per KPI row."""
    sections = {"summary": executive_summary(kpis), **kpis._asdict()}
    report_date = F.lit(as_utc(run_time).isoformat()).alias("report_date")
    records = union_all(
        cast_decimals_to_double(df)
        .select(F.lit(section).alias("section"), report_date, "*")
        .select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))
        for section, df in sections.items()
    )
    records.write.text(report_path(folder, run_time, "json"))


def read_json_report(spark: SparkSession, folder: str, run_time: datetime) -> DataFrame:
    """Read a run's JSON report. Missing fields are null, and malformed JSON raises an error."""
    path = report_path(folder, run_time, "json")
    return spark.read.json(path, schema=JSON_RECORD_SCHEMA, mode="FAILFAST")


def report_path(folder: str, run_time: datetime, extension: str) -> str:
    """Return the output path of a run's report."""
    return f"{folder}/business_report_{format_run_id(run_time)}.{extension}"
