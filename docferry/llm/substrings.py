"""Cross-document substring deduplication with a count-min sketch prefilter.

Documents are hash-partitioned once into blocks of bounded size. The sketch has as many shards as
there are blocks, so it scales with the corpus, and no task ever holds more than one shard.

1. Each block emits a sparse sketch, four bytes per window. Each shard merges its input and returns
   to every block the entries with an estimated count of two or more. Count-min never
   underestimates, so there are no false negatives.
2. Only these candidate windows are grouped, by a 128-bit hash of their words: first within each
   block, so that even a passage in a third of all documents has its hash shuffled once per block,
   then across blocks.
3. Each block removes the windows that also occur in a document with a smaller id.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docferry.llm.frames import (
    ROW_BYTES,
    alias_passthrough_columns,
    group_one_per_partition,
    require_positive,
    restore_passthrough_columns,
)
from docferry.llm.words import (
    Words,
    distinct,
    is_in,
    lengths_to_offsets,
    run_start_mask,
    window_hashes,
    find_word_boundaries,
)

# One odd multiplier per sketch row, used to hash a window's key to a counter in that row.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_COUNTERS_PER_WINDOW = 3
_NO_ID = np.iinfo(np.int64).max

_SKETCH_SCHEMA = "shard int, key array<int>, block int"
_CANDIDATES_SCHEMA = "block int, address array<long>"
_OCCURRENCES_SCHEMA = """
    shard int, high array<long>, low array<long>, doc_id array<long>, start array<int>,
    lost array<boolean>, block int
"""
_DUPLICATES_SCHEMA = "block int, start array<int>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, stop long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words also found under a smaller ``doc_id``.

    Words are compared without normalisation, and windows are matched against the original input.
    A word is removed with its trailing whitespace; all other text is preserved. Adds ``n_words``,
    ``n_removed`` and ``removed``, the removed word index ranges. Each task holds about
    ``block_bytes`` of text.

    Returns one row per input row, so empty input gives empty output. Null texts, texts shorter
    than a window and repeats within one document are unchanged. A very long text is processed
    whole by a single task. Rows with the same id are not deduplicated against each other, and null
    ids sort last. Other columns pass through unless their names collide with an output column.
    """
    require_positive(window=window, block_bytes=block_bytes)
    row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    n_blocks = max(
        1, math.ceil((docs.agg(F.sum(row_size)).first()[0] or 0) / block_bytes)
    )
    rows = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"),
        coalesce(col("doc_id").cast("long"), lit(_NO_ID)).alias("doc_id"),
        "text",
        struct(*alias_passthrough_columns(docs.drop("text").columns)).alias("row"),
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([rows.schema["row"], *result_schema])
    arrow_schema = to_arrow_schema(schema)

    def build_sketch(block: pa.Table) -> pa.Table:
        return build_block_sketch(block, window, n_blocks)

    def emit_occurrences(block: pa.Table, candidates: pa.Table) -> pa.Table:
        return _emit_candidate_occurrences(
            _sort_block(block), _flatten_column(candidates, "address"), window, n_blocks
        )

    def remove_duplicates(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _remove_duplicate_windows(
            _sort_block(block),
            _flatten_column(duplicates, "start"),
            window,
            arrow_schema,
        )

    # All three passes read the same shuffle files.
    blocks = group_one_per_partition(rows, "block", n_blocks)
    sketches = group_one_per_partition(
        blocks.applyInArrow(build_sketch, _SKETCH_SCHEMA), "shard", n_blocks
    )
    candidates = group_one_per_partition(
        sketches.applyInArrow(estimated_repeats, _CANDIDATES_SCHEMA), "block", n_blocks
    )
    occurrences = group_one_per_partition(
        blocks.cogroup(candidates).applyInArrow(emit_occurrences, _OCCURRENCES_SCHEMA),
        "shard",
        n_blocks,
    )
    duplicates = group_one_per_partition(
        occurrences.applyInArrow(_find_duplicate_windows, _DUPLICATES_SCHEMA),
        "block",
        n_blocks,
    )
    deduplicated = (
        blocks.cogroup(duplicates)
        .applyInArrow(remove_duplicates, schema)
        .select("*", "row.*")
    )
    return restore_passthrough_columns(
        deduplicated, docs.columns, {name: col(name) for name in result_schema.names}
    )


def build_block_sketch(block: pa.Table, window: int, shards: int) -> pa.Table:
    """Build a block's sparse sketch: window keys grouped by shard, each listed at most twice."""
    words = Words(block["text"])
    hashes = window_hashes(words.hashes(), window)[words.window_starts(window)]
    addresses = np.sort(_encode_addresses(hashes, shards))
    addresses = np.concatenate(
        [addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]]]
    )
    packed = _pack_for_shuffle("shard", addresses >> 32, key=addresses.astype(np.int32))
    return packed.append_column("block", pa.repeat(block["block"][0], len(packed)))


def estimated_repeats(sketches: pa.Table) -> pa.Table:
    """Merge one shard's sketches; return each block's entries with an estimated count above one."""
    keys = _flatten_column(sketches, "key").view(np.uint32)
    width = np.uint64(_COUNTERS_PER_WINDOW * len(keys))
    estimate = np.full(len(keys), 2, np.uint8)
    for multiplier in _ROW_MULTIPLIERS:
        buckets = (keys * np.uint32(multiplier) * width >> np.uint64(32)).view(np.int64)
        counters = np.minimum(np.bincount(buckets), 2).astype(np.uint8)
        np.minimum(estimate, counters[buckets], out=estimate)
    is_candidate = estimate > 1
    addresses = keys[is_candidate].astype(np.int64) | sketches["shard"][0].as_py() << 32
    return _pack_for_shuffle(
        "block", _source_blocks(sketches, "key")[is_candidate], address=addresses
    )


def _emit_candidate_occurrences(
    block: pa.Table, candidates: np.ndarray, window: int, shards: int
) -> pa.Table:
    """Emit a block's candidate windows, sharded by their hash.

    Duplicates already found within the block need no hash and are all routed through one shard.
    """
    words = Words(block["text"])
    starts = words.window_starts(window)
    high = window_hashes(words.hashes(), window)
    starts = starts[
        is_in(_encode_addresses(high[starts], shards), distinct(candidates))
    ]
    high = high[starts]
    low = window_hashes(words.hashes(seed=1), window)[starts]
    doc_ids = block["doc_id"].to_numpy()[words.owner[starts]]
    is_duplicate = _is_duplicate_of_smaller_id(high, low, doc_ids)

    block_id = block["block"][0]
    packed = _pack_for_shuffle(
        "shard",
        np.where(is_duplicate, block_id.as_py(), _encode_addresses(high, shards) >> 32),
        high=np.where(is_duplicate, 0, high.view(np.int64)),
        low=np.where(is_duplicate, 0, low.view(np.int64)),
        doc_id=np.where(is_duplicate, _NO_ID, doc_ids),
        start=starts.astype(np.int32),
        lost=is_duplicate,
    )
    return packed.append_column("block", pa.repeat(block_id, len(packed)))


def _find_duplicate_windows(claims: pa.Table) -> pa.Table:
    has_earlier_match = _is_duplicate_of_smaller_id(
        *(_flatten_column(claims, name) for name in ("high", "low", "doc_id"))
    )
    is_duplicate = has_earlier_match | _flatten_column(claims, "lost")
    return _pack_for_shuffle(
        "block",
        _source_blocks(claims, "start")[is_duplicate],
        start=_flatten_column(claims, "start")[is_duplicate],
    )


def _is_duplicate_of_smaller_id(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    order = np.lexsort((low, high))
    is_group_start = run_start_mask(high[order]) | run_start_mask(low[order])
    min_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(doc_ids), bool)
    is_duplicate[order] = doc_ids[order] > min_ids[np.cumsum(is_group_start) - 1]
    return is_duplicate


def _remove_duplicate_windows(
    block: pa.Table, duplicate_starts: np.ndarray, window: int, schema: pa.Schema
) -> pa.Table:
    """Remove the windows that begin at the block-level word indices in ``duplicate_starts``."""
    duplicate_starts = np.sort(duplicate_starts).astype(np.int64)
    results, word_offset = [], 0
    for text in block["text"].cast(pa.large_binary()).to_pylist():
        word_starts = find_word_boundaries(np.frombuffer(text or b"", np.uint8))[::2]
        low, high = duplicate_starts.searchsorted(
            [word_offset, word_offset + len(word_starts)]
        )
        spans = (
            _covered_spans(duplicate_starts[low:high] - word_offset, window)
            if low < high
            else []
        )
        if spans:
            bounds = [0, *np.append(word_starts, len(text))[np.ravel(spans)], len(text)]
            text = b"".join(
                text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            )
        results.append(
            (text, len(word_starts), sum(stop - start for start, stop in spans), spans)
        )
        word_offset += len(word_starts)
    return pa.table([block["row"], *map(list, zip(*results))], schema=schema)


def _covered_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    gaps = np.flatnonzero(np.diff(starts) > window)
    first = starts[np.append(0, gaps + 1)]
    last = starts[np.append(gaps, -1)]
    return list(zip(first.tolist(), (last + window).tolist()))


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort rows deterministically so block-level word indices match across passes and retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _encode_addresses(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Pack a window's shard into the upper 32 bits and its shard-local key into the lower 32."""
    shard = (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return (shard << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)


def _pack_for_shuffle(
    partition_column: str, partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack values into one row of arrays per partition, which greatly reduces shuffle cost."""
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, counts = np.unique(partition_ids, return_counts=True)
    offsets = lengths_to_offsets(counts)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table({partition_column: unique_ids.astype(np.int32), **list_columns})


def _flatten_column(packed: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(packed[column]).to_numpy()


def _source_blocks(packed: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        packed["block"].to_numpy(), pc.list_value_length(packed[column]).to_numpy()
    )
