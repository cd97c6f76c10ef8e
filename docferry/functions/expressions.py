"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    transform,
    try_element_at,
    when,
)


def column_named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas or across conditional branches.
    """
    return transform(array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap a select expression to block predicate pushdown through it.

    Catalyst otherwise inlines an expensive expression into every filter that references its column.
    """
    return explode(array(value))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending it to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def isin_lookup(index: Column, indices: Collection[int]) -> Column:
    """Evaluate ``index.isin(indices)`` by array lookup, for up to a few hundred thousand splits."""
    flags = [False] * (max(indices, default=0) + 1)
    for i in indices:
        flags[i] = True
    return get(literal_array(flags, "boolean"), index).eqNullSafe(True)


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of size ``length`` by binary search."""
    strides = [1 << bit for bit in reversed(range(length.bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        probe = count + stride
        return when(try_element_at(sorted_array, probe) <= value, probe).otherwise(
            count
        )

    return mark_non_nullable(aggregate(literal_array(strides, "int"), lit(0), advance))


def mark_non_nullable(value: Column) -> Column:
    """Mark a numeric column as non-nullable so joins do not re-evaluate it for a null check."""
    return coalesce(value, lit(0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative numbers using exact integer division; ``/`` would cast to double."""
    return call_function("div", dividend, lit(divisor))
