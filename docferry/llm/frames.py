"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col

from docferry.functions.expressions import column_named
from docferry.llm.words import batch_by_bytes

# Per-row overhead in addition to the text, so that shards of empty texts are also bounded in size.
ROW_BYTES = 64

_COUNTER_SLICES = 64
_SLICE_SCHEMA = "slice_no long, counters binary"


def alias_passthrough_columns(names: Sequence[str]) -> list[Column]:
    """Alias input columns to avoid collisions with internal ones while allowing column pruning."""
    return [column_named(name).alias(_passthrough_name(name)) for name in names]


def restore_passthrough_columns(
    df: DataFrame, names: Sequence[str], results: Mapping[str, Column]
) -> DataFrame:
    """Restore passthrough column names and add ``results``, replacing columns of the same name."""
    columns = {name.lower(): col(_passthrough_name(name)).alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in results.items()}
    return df.select(*columns.values())


def _passthrough_name(name: str) -> str:
    return f"carried_{name.encode().hex()}"


def group_one_per_partition(
    df: DataFrame, id_col: str, num_partitions: int
) -> GroupedData:
    """Group by an int column with values below ``num_partitions``, one group per partition."""
    return df.repartitionById(num_partitions, id_col).groupBy(id_col)


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` if any setting is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")


def aggregate_counters(
    docs: DataFrame, update_counters: Callable[[np.ndarray, pa.Array], None], size: int
) -> np.ndarray:
    """Apply ``update_counters(counters, texts)`` to all texts and return the ``size`` totals.

    Each task fills its own counter array. The arrays are summed slice by slice on the executors,
    so only one array is collected to the driver, regardless of corpus size.
    """
    slice_size = -(-size // _COUNTER_SLICES)

    def encode_slices(slices: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for slice_no, counters in slices.items():
            if counters.any():
                data = pa.compress(counters, "zstd", asbytes=True)
                yield pa.record_batch({"slice_no": [slice_no], "counters": [data]})

    def decode_slice(data: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(data, slice_size * 8, "zstd"), np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((_COUNTER_SLICES, slice_size), np.int64)
        for batch in batches:
            for texts in batch_by_bytes(batch["text"]):
                update_counters(counters.reshape(-1), texts)
        yield from encode_slices(dict(enumerate(counters)))

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for slice_no, data in zip(batch["slice_no"].to_pylist(), batch["counters"]):
                sums[slice_no] = sums.get(slice_no, 0) + decode_slice(data.as_buffer())
        yield from encode_slices(sums)

    partials_df = docs.select("text").mapInArrow(count_partition, _SLICE_SCHEMA)
    totals = np.zeros((_COUNTER_SLICES, slice_size), np.int64)
    for row in (
        partials_df.repartition("slice_no")
        .mapInArrow(sum_slices, _SLICE_SCHEMA)
        .collect()
    ):
        totals[row.slice_no] = decode_slice(row.counters)
    return totals.reshape(-1)[:size]
