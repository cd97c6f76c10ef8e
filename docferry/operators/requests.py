"""Range joins between key ranges and documents, without a cross join.

Range endpoints split the key space into slots, so each range spans consecutive whole slots. Each
span is decomposed into aligned blocks of 1, 2, 4, ... slots (dyadic intervals). Ranges and slots
can then be matched with equi-joins whose size grows logarithmically with the number of ranges.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    flatten,
    inline,
    struct,
    transform,
    when,
)

from docferry.functions.expressions import floor_div, literal_array
from docferry.functions.field_paths import parse_field_list
from docferry.functions.keys import ordered_bounds, next_key
from docferry.operators.layout import Layout, layout_from_plan
from docferry.runtime import create_local_dataframe


def with_bounds(requests: DataFrame) -> DataFrame:
    """Add ``low_key`` and ``high_key`` from ``start_key`` and ``end_key``, swapped if reversed."""
    low, high = ordered_bounds(col("start_key"), col("end_key"))
    return requests.withColumns({"low_key": low, "high_key": high})


def assign_slots(
    requests: DataFrame, extra_split_points: Iterable[str] = ()
) -> tuple[DataFrame, Layout]:
    """Add bounds, ``paths``, ``first_slot`` and ``last_slot``; also return the slot layout.

    ``extra_split_points`` adds slot start keys, which can be used to subdivide wide slots.
    """
    bounded_df = with_bounds(requests).withColumn(
        "paths", parse_field_list(col("field_list"))
    )
    endpoints = explode(array("low_key", next_key(col("high_key"))))
    split_points_df = create_local_dataframe(
        requests.sparkSession, zip(extra_split_points), "start_key string"
    )
    slots = layout_from_plan(split_points_df.union(bounded_df.select(endpoints)))
    assigned_df = slots.assign(
        slots.assign(bounded_df, "low_key", "first_slot"), "high_key", "last_slot"
    )
    last_slot = when(col("high_key").isNull(), slots.count - 1).otherwise(
        col("last_slot")
    )
    return assigned_df.withColumn("last_slot", last_slot), slots


def _block_widths(slots: Layout) -> Column:
    return literal_array(
        [1 << level for level in range(slots.count.bit_length())], "bigint"
    )


def _block_struct(width: Column, index: Column) -> Column:
    return struct(width.alias("width"), index.alias("block"))


def covering_blocks(slots: Layout) -> Column:
    """Return the disjoint (width, block) pairs covering a request's slots, at most two per width."""

    def get_boundary_blocks(width: Column) -> Column:
        start = floor_div(col("first_slot") + width - 1, width)
        end = floor_div(col("last_slot") + 1, width)
        # A block whose sibling is also inside the range is covered by their parent block.
        return array(
            when((start < end) & (start % 2 == 1), _block_struct(width, start)),
            when((start < end) & (end % 2 == 1), _block_struct(width, end - 1)),
        )

    return array_compact(flatten(transform(_block_widths(slots), get_boundary_blocks)))


def enclosing_blocks(slot: Column, slots: Layout) -> Column:
    """Return the (width, block) pairs that contain a slot, one per width."""
    return transform(
        _block_widths(slots), lambda width: _block_struct(width, floor_div(slot, width))
    )


def get_latest_request_per_slot(
    requests: DataFrame, slots: Layout, non_empty_slots_df: DataFrame
) -> DataFrame:
    """Return the highest ``request_id`` per ``sink_name`` that covers each non-empty ``slot``.

    Only slots in ``non_empty_slots_df`` are included, so each row has at least one document to copy.
    """
    latest_request_id = F.max("request_id").alias("request_id")
    latest_per_block_df = (
        requests.select("sink_name", "request_id", inline(covering_blocks(slots)))
        .groupBy("sink_name", "width", "block")
        .agg(latest_request_id)
    )
    blocks_df = non_empty_slots_df.select(
        "slot", inline(enclosing_blocks(col("slot"), slots))
    )
    return (
        blocks_df.join(latest_per_block_df, ["width", "block"])
        .groupBy("sink_name", "slot")
        .agg(latest_request_id)
    )
