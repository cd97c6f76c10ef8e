"""Deduplicate rows by key, keeping the row with the highest precedence.

Precedence is a list of column names, compared in order, with null as the lowest value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct

from docferry.functions.expressions import column_named
from docferry.functions.keys import KEY


def deduplicate_by_precedence(
    df: DataFrame, precedence: Sequence[str], group_cols: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return the highest-precedence row per key, sorted within partitions by ``group_cols``.

    ``group_cols`` holds the key and any columns derived from it. Input already partitioned by a
    subset of them is not shuffled. Otherwise each partition is deduplicated before the shuffle,
    so hot keys do not cause skew.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        *[column_named(n).desc() for n in precedence]
    )
    ranked_df = df.withColumn("_place", row_number().over(window))
    return ranked_df.filter(col("_place") == 1).drop("_place")


def deduplicate_hot_keys(
    df: DataFrame, hot_keys: list[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate only ``hot_keys`` to prevent skew in downstream tasks.

    All other rows pass through unchanged, which avoids an extra shuffle for most of the data.
    """
    if not hot_keys:
        return df
    is_hot = col(KEY).isin(hot_keys)
    return df.filter(~is_hot).union(
        deduplicate_by_precedence(df.filter(is_hot), precedence)
    )


def deduplicate_with_totals(
    df: DataFrame, precedence: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the highest-precedence row per key, plus ``agg_exprs`` over all of that key's rows.

    Rows are partially aggregated before the shuffle.
    """
    top_row = max_by(struct("*"), struct(*map(column_named, precedence)))
    aggregated_df = df.groupBy(KEY).agg(top_row.alias("_winner"), *agg_exprs)
    return aggregated_df.select("_winner.*", *aggregated_df.columns[2:])
