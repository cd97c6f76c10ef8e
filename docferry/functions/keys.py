"""Document keys: strings that compare exactly, by code point."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, greatest, java_method, least, lit, when

KEY = "_id"


@dataclass(frozen=True)
class KeyRange:
    """An inclusive key range from ``low`` to ``high``. ``None`` leaves that side unbounded."""

    low: str | None = None
    high: str | None = None

    @classmethod
    def between(cls, start_key: str | None, end_key: str | None) -> "KeyRange":
        """Create a range from two bounds given in either order."""
        if start_key is None or end_key is None:
            return cls(start_key, end_key)
        return cls(*sorted((start_key, end_key)))

    def condition(self) -> Column:
        """Return a predicate on the key column that can be pushed down to the Parquet scan."""
        condition = lit(True)
        if self.low is not None:
            condition &= col(KEY) >= self.low
        if self.high is not None:
            condition &= col(KEY) <= self.high
        return condition


ALL_KEYS = KeyRange()


def ordered_bounds(start_key: Column, end_key: Column) -> tuple[Column, Column]:
    """Order two bound columns as (low, high), like ``KeyRange.between``. Null means unbounded."""
    return (
        when(start_key.isNotNull(), least(start_key, end_key)),
        when(end_key.isNotNull(), greatest(start_key, end_key)),
    )


def next_key(key: Column) -> Column:
    """Return the smallest possible key greater than ``key``."""
    return concat(key, lit("\0"))


def java_string_hash(key: Column) -> Column:
    """Compute ``String.hashCode``: ``31 * hash + unit`` per UTF-16 unit, wrapping at 32 bits."""
    return java_method(lit("java.util.Objects"), lit("hashCode"), key).cast("int")
