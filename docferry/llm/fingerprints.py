"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles.

The k smallest hashes of a union are among the k smallest of its input sets. Sketches therefore
merge losslessly, and two sketches give a uniform sample of their union for estimating overlap. All
estimates are exact below k shingles; otherwise the error is about ``1 / sqrt(k)``.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lpad,
    row_number,
    sort_array,
    transform,
    try_divide,
    when,
)

from docferry.functions.expressions import column_named, let
from docferry.llm.frames import require_positive
from docferry.llm.words import BATCH_BYTES, Words, distinct, to_list_array, text_udf

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_WHITESPACE_PATTERN = re.compile(rb"\s")


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Return the ``k`` smallest hashes of a text's distinct ``width``-word shingles, ascending.

    ASCII letters are lowercased. A text with fewer than ``width`` words is a single shingle, and a
    null or blank text has an empty sketch. Very long texts are sketched in chunks, then merged.
    """
    require_positive(k=k, width=width)

    def compute_bottom_k(texts: pa.Array) -> list[np.ndarray]:
        return [
            distinct(hashes)[:k]
            for hashes in Words(texts, fold_case=True).shingles(width)
        ]

    def sketch_batch(texts: pa.Array) -> pa.Array:
        if len(texts) > 1:
            return to_list_array(compute_bottom_k(texts))
        chunks = iter_overlapping_chunks(
            texts[0].as_buffer().to_pybytes(), width, BATCH_BYTES
        )
        sketches = [compute_bottom_k(pa.array([chunk]))[0] for chunk in chunks]
        return to_list_array([distinct(np.concatenate(sketches))[:k]])

    return text_udf(sketch_batch, "array<long>")(text)


def iter_overlapping_chunks(
    text: bytes, width: int, part_bytes: int
) -> Iterator[bytes]:
    """Yield overlapping chunks of about ``part_bytes`` that preserve the text's exact shingles."""
    words, start, has_shingle = [], 0, False
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + part_bytes)
        stop = whitespace_match.end() if whitespace_match else len(text)
        words += text[start:stop].split()
        if len(words) >= width:
            yield b" ".join(words)
            words = words[len(words) - width + 1 :]
            has_shingle = True
        start = stop
    if not has_shingle:
        yield b" ".join(words)


def add_sketches(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``sketch`` column computed from the full ``text`` of each row, without a shuffle.

    Identical texts get identical sketches; null and empty texts get an empty sketch. Duplicate rows
    and other columns pass through, and an existing ``sketch`` column is replaced. Empty input
    produces empty output.
    """
    return docs.withColumn("sketch", sketch("text", k, width))


def merge_sketches(sketches: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Return one ``sketch`` per ``key`` value, including null, for the union of its rows' shingles.

    Each task emits at most ``k`` hashes per key, so a key may have any number of rows.
    """
    hash_window = Window.partitionBy("key").orderBy(col("hash").asc_nulls_last())
    return (
        sketches.select(
            column_named(key).alias("key"), explode_outer("sketch").alias("hash")
        )
        .distinct()
        .withColumn("rank", row_number().over(hash_window))
        .filter(col("rank") <= k)
        .groupBy(col("key").alias(key))
        .agg(sort_array(collect_list("hash")).alias("sketch"))
    )


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sketched sets. Return 1 if both are empty."""

    def estimate_jaccard(sample: Column) -> Column:
        intersection = array_intersect(array_intersect(left, right), sample)
        return _ratio_or_one(array_size(intersection), array_size(sample))

    union = sort_array(array_union(left, right))
    both_exact = (array_size(left) < k) & (array_size(right) < k)
    return let(
        F.slice(union, 1, when(both_exact, 2 * k).otherwise(k)), estimate_jaccard
    )


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``query``'s shingles that also occur in ``reference``.

    Return 1 if ``query`` is empty, or null if ``reference`` is so much larger that none of
    ``query``'s hashes fall within the range its sketch covers.
    """
    sample = F.filter(query, lambda x: coalesce(x <= get(reference, k - 1), lit(True)))
    estimate = try_divide(
        array_size(array_intersect(query, reference)), array_size(sample)
    )
    return when(array_size(query) == 0, 1.0).otherwise(estimate)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of a sketched set from the density of its smallest hashes."""
    normalized_kth = (get(hashes, k - 1).cast("double") + 2.0**63) / 2.0**64
    return coalesce(
        try_divide(lit(k - 1), normalized_kth), array_size(hashes).cast("double")
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return array_join(transform(hashes, lambda x: lpad(F.hex(x), 16, "0")), "")


def _ratio_or_one(count: Column, total: Column) -> Column:
    return coalesce(try_divide(count, total), lit(1.0))
