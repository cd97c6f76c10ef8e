"""Current and forecast data skew across a table's splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    lit,
    row_number,
    to_date,
    try_divide,
    unix_date,
    when,
)

from docferry.functions.keys import KEY
from docferry.operators.layout import Layout, compute_split_stats
from docferry.operators.lines import filter_keyed_lines
from docferry.runtime import materialize


def compute_split_balance(documents: DataFrame, layout: Layout) -> DataFrame:
    """Return ``compute_split_stats`` with an added ``fill_ratio`` column.

    The ratio is a split's document count divided by the mean count, or null if the table is empty.
    """
    total_docs = documents.select(count("*")).scalar()
    fill_ratio = try_divide(col("n_docs") * layout.count, total_docs)
    return compute_split_stats(documents, layout).withColumn("fill_ratio", fill_ratio)


def find_largest_documents(
    documents: DataFrame, layout: Layout, size: Column, top: int
) -> DataFrame:
    """Find the ``top`` largest documents in each split.

    Returns split_no, size_rank, _id, n_bytes and split_bytes. Spark also applies a rank limit below
    1,000 before the shuffle, so a skewed split shuffles at most ``top`` rows per task.
    """
    if not 1 <= top < 1000:
        raise ValueError(f"top must be from 1 to 999, not {top}")
    doc_sizes = layout.assign(documents.select(KEY, size.cast("long").alias("n_bytes")))
    size_window = Window.partitionBy("split_no").orderBy(desc("n_bytes"), KEY)
    split_totals = doc_sizes.groupBy("split_no").agg(
        F.sum("n_bytes").alias("split_bytes")
    )
    return (
        doc_sizes.withColumn("size_rank", row_number().over(size_window))
        .filter(col("size_rank") <= top)
        .join(split_totals, "split_no")
        .select("split_no", "size_rank", KEY, "n_bytes", "split_bytes")
    )


def forecast_growth(
    stored: DataFrame, lines: DataFrame, layout: Layout, days_ahead: int
) -> DataFrame:
    """Forecast each split's document count by linear regression on its daily size.

    Returns split_no, n_docs, docs_per_day and forecast_docs. A split's daily size counts the stored
    keys and those sent so far, for every day from the first to the last ``sent_at`` of a valid
    line. The result is empty if there are no such lines.

    The fit uses a closed form instead of generating a row per day. Over ``n`` days, a key that
    arrives on day ``t`` adds ``(n - t) / n`` to the mean size and ``6 t (n - t) / (n^3 - n)`` to
    the least-squares slope.
    """
    dated_lines = filter_keyed_lines(lines.filter(col("sent_at").isNotNull()))
    key_days = dated_lines.select(KEY, unix_date(to_date("sent_at")).alias("day"))
    per_key = (
        key_days.unionByName(stored.select(KEY), allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            bool_or(col("day").isNull()).alias("is_stored"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    arrivals = materialize(
        layout.assign(per_key)
        .groupBy("split_no", "is_stored", "first_day")
        .agg(count("*").alias("n_keys"), F.max("last_day").alias("last_day")),
        "arrivals",
    )
    first_day, last_day = arrivals.agg(F.min("first_day"), F.max("last_day")).first()
    has_lines = first_day is not None
    n = last_day - first_day + 1 if has_lines else 1

    t = when(col("is_stored"), 0.0).otherwise(col("first_day") - (first_day or 0))
    trends = arrivals.groupBy("split_no").agg(
        F.sum("n_keys").alias("n_docs"),
        (F.sum(col("n_keys") * t * (n - t)) * 6 / float(max(n**3 - n, 1))).alias(
            "docs_per_day"
        ),
        (F.sum(col("n_keys") * (n - t)) / n).alias("mean"),
    )
    forecast = col("mean") + col("docs_per_day") * ((n - 1) / 2 + days_ahead)
    return (
        layout.with_empty_splits(trends, zeros=["n_docs", "docs_per_day", "mean"])
        .select("split_no", "n_docs", "docs_per_day", forecast.alias("forecast_docs"))
        .filter(lit(has_lines))
    )
