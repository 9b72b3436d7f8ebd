"""Arithmetic, binning and formatting expressions for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = "decimal(38,4)"
CURRENCY_SYMBOL = "₹"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def bucket(value: Column, bins: Sequence[tuple[float, str]]) -> Column:
    """Label a value using ascending (lower bound, label) bins; null below the first bound."""
    return F.coalesce(
        *(F.when(value >= lower_bound, label) for lower_bound, label in reversed(bins))
    )


def format_currency(amount: Column) -> Column:
    """Round an amount half to even and format it like ₹1,234,567."""
    return F.concat(F.lit(CURRENCY_SYMBOL), F.format_number(amount, 0))


def cast_decimals_to_double(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast decimal columns not in `keep` to double. Apply last, after all sums and comparisons."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType) and field.name not in keep
        }
    )
