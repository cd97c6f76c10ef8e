"""String formats and parsing for data types that have no native JSON representation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_extract, unbase64, when
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

# ``to_json`` options that preserve nulls and microseconds and ignore the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Accepted formats. A cast alone would also allow padding, other formats and trailing characters.
_INTEGER_PATTERN = r"-?\d+"
FINITE_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
NON_FINITE_PATTERN = r"NaN|-?Infinity"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r"T\d\d:\d\d:\d\d\.\d{6}"
BASE64_PATTERN = r"(?:[A-Za-z\d+/]{4})*+(?:[A-Za-z\d+/]{2}==|[A-Za-z\d+/]{3}=)?"

_MICROS_PER_SECOND = 1_000_000


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def interval_micros(interval: Column) -> Column:
    """Convert a day-time interval to its exact length in microseconds."""
    seconds = interval.cast("interval second").cast("decimal(20,6)")
    return (seconds * _MICROS_PER_SECOND).cast("long")


def parse_typed_value(text: Column, dtype: DataType) -> Column:
    """Parse text as ``dtype``. Return null if it is malformed or out of range."""

    def matches(pattern: str) -> Column:
        return text.rlike(rf"\A(?:{pattern})\z")

    def cast_if_matches(pattern: str) -> Column:
        return regexp_extract(text, rf"\A(?:{pattern})\z", 0).try_cast(
            dtype.simpleString()
        )

    match dtype:
        case IntegralType():
            return cast_if_matches(_INTEGER_PATTERN)
        case DecimalType():
            return cast_if_matches(
                _INTEGER_PATTERN + (rf"\.\d{{{dtype.scale}}}" if dtype.scale else "")
            )
        case FloatType():
            finite = when(
                is_finite(cast_if_matches(FINITE_PATTERN)), text.try_cast("float")
            )
            return coalesce(finite, cast_if_matches(NON_FINITE_PATTERN))
        case DoubleType():
            return cast_if_matches(NON_FINITE_PATTERN)
        case DateType():
            return cast_if_matches(DATE_PATTERN)
        case TimestampNTZType():
            return cast_if_matches(TIMESTAMP_PATTERN)
        case TimestampType():
            return cast_if_matches(TIMESTAMP_PATTERN + "Z")
        case BinaryType():
            return when(matches(BASE64_PATTERN), unbase64(text))
        case DayTimeIntervalType():
            seconds = (
                parse_typed_value(text, LongType()).cast("decimal(19,0)")
                / _MICROS_PER_SECOND
            )
            return seconds.cast("decimal(19,6)").cast("interval second").cast(dtype)
    raise ValueError(f"{dtype.simpleString()} has no JSON form")
