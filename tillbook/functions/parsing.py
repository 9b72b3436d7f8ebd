"""Parse numbers and timestamps from trimmed strings. Invalid input returns null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.dates import MICROS_PER_MINUTE

MEASURE_TYPE = "decimal(18,4)"

_MANTISSA_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*\d{1,4})?\z"
# Matches zero with any exponent, or a value that underflows to zero. A cast rejects the former
# and takes minutes on the latter.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"^[+-]?(?:0++\.?0*|\.0+)[eE][+-]?\d+\z|"
    + _MANTISSA_PATTERN
    + r"[eE]-0*[1-9]\d{4,}\z"
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
# Group 1 captures the local date and time. The UTC offset follows, and is invalid without a time.
_ISO_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}(?:\z|[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
# Fast path for the most common format, which needs no padding or offset handling.
_SIMPLE_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d\z"
_MIDNIGHT_TEMPLATE = "0000-00-00T00:00:00"


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent into a decimal.

    Values are rounded half up to four places. Unlike doubles, decimals sum to the same result
    regardless of partitioning.
    """
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(MEASURE_TYPE)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(MEASURE_TYPE)),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time (default midnight) and offset (default UTC).

    A plain cast would also accept "2024" or "12:30", and would apply the session time zone.
    """
    simple_timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(_SIMPLE_TIMESTAMP_PATTERN), simple_timestamp).otherwise(
        _parse_any_format(text)
    )


def day_first_to_iso(text: Column) -> Column:
    """Convert a leading dd/MM/yyyy date to yyyy-MM-dd, leaving other text unchanged."""
    return F.regexp_replace(text, r"^(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")


def _parse_any_format(text: Column) -> Column:
    local_time = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1)
    padding = F.substr(F.lit(_MIDNIGHT_TEMPLATE), F.length(local_time) + 1)
    local_as_utc = F.concat(local_time, padding, F.lit("Z")).try_cast("timestamp")
    return F.timestamp_micros(
        F.unix_micros(local_as_utc) - _parse_offset_minutes(text) * MICROS_PER_MINUTE
    )


def _parse_offset_minutes(text: Column) -> Column:
    """Return a trailing +HH:mm or -HH:mm offset in minutes, or 0 if there is none."""
    sign = F.substring(text, -6, 1)
    hours, minutes = (
        F.substring(text, start, 2).try_cast("long") for start in (-5, -2)
    )
    abs_offset = hours * 60 + minutes
    return (
        F.when(sign == "+", abs_offset)
        .when((sign == "-") & text.contains(":"), -abs_offset)
        .otherwise(0)
    )
