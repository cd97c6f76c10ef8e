"""Words and their hashes for a batch of texts, as flat arrays. This code runs inside tasks.

A word is a run of characters other than ASCII white space. A null text counts as an empty one.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WHITE_SPACE = " \t\n\x0b\x0c\r"
BATCH_BYTES = 2 << 20

# A term is so many bits of a word's hash: enough for statistics, with room for a text's number.
TERM_BITS = 40

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Words up to this length are hashed all at once, eight bytes a step, and longer ones one by one.
_TYPICAL_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def fill_null_texts(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Texts as one array without nulls."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def batch_by_bytes(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Consecutive slices of at most ``limit`` bytes; a longer text is a slice of its own."""
    texts = fill_null_texts(texts)
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield texts.slice(start, stop - start)
        start = stop


def text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """An Arrow UDF that hands ``function`` slices of bounded size, without nulls."""

    def over_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in batch_by_bytes(texts)])

    over_batch.__name__ = function.__name__
    return arrow_udf(over_batch, result_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    return fresh


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For hashes, sorting is much faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Marks the values that occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """One or more NumPy arrays as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), np.concatenate(rows)
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """The places in some bytes at which words start and end, alternately."""
    is_blank = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    return np.flatnonzero(np.diff(is_blank, prepend=True))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes, built by doubling the covered length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hashes[:-step] * _GOLDEN_GAMMA + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX_MULTIPLIERS[0]
        covered += step
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


class Words:
    """All words of one or more texts, in order.

    A word has ``lengths`` bytes and lies in the text numbered ``owner``. Text ``i`` has
    ``counts[i]`` words, from ``offsets[i]`` on.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False):
        texts = (
            pc.ascii_lower(fill_null_texts(texts))
            if fold_case
            else fill_null_texts(texts)
        )
        # Blanks keep the texts apart, and allow reading eight bytes from anywhere in a word.
        spaced = pc.binary_join_element_wise(
            texts, *pa.array(["", " " * 8], texts.type)
        )
        bounds = lengths_to_offsets(pc.binary_length(spaced).to_numpy())
        self._data = np.frombuffer(spaced.buffers()[2], np.uint8, bounds[-1])
        edges = find_word_boundaries(self._data)
        self._starts = edges[::2]
        self.lengths = edges[1::2] - edges[::2]
        self.offsets = np.searchsorted(self._starts, bounds)
        self.counts = np.diff(self.offsets)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word."""
        eight_bytes_at = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        usual_lengths = np.arange(_TYPICAL_WORD_BYTES + 1, dtype=np.uint64)
        by_length = _mix_hashes((usual_lengths + 64 * seed) * _GOLDEN_GAMMA)
        hashes = by_length.take(self.lengths, mode="clip")
        unfinished = slice(None)
        for done in range(0, _TYPICAL_WORD_BYTES, 8):
            inside = _LOW_BYTE_MASKS.take(self.lengths[unfinished] - done, mode="clip")
            chunk = eight_bytes_at[self._starts[unfinished] + done] & inside
            hashes[unfinished] = _mix_hashes(hashes[unfinished] ^ chunk)
            unfinished = np.flatnonzero(self.lengths > done + 8)
        for word in unfinished:
            text = self._data[self._starts[word] :][: self.lengths[word]]
            hashes[word] = xxhash.xxh3_64_intdigest(text, seed)
        return hashes

    def terms(self) -> np.ndarray:
        """Each word's hash, cut to ``TERM_BITS``."""
        return (self.hashes() >> np.uint64(64 - TERM_BITS)).view(np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text start."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> list[np.ndarray]:
        """Each text's shingle hashes, as signed numbers. Fewer words than that are one shingle."""
        padding = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], padding), 0)
        hashes = window_hashes(padded, width).view(np.int64)
        starts = lengths_to_offsets(self.counts + padding).tolist()
        return [
            hashes[low : max(low, high - width + 1)]
            for low, high in zip(starts, starts[1:])
        ]

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, term and count of each distinct term of each text, in text order."""
        pairs = np.sort(self.owner << TERM_BITS | self.terms())
        first = np.flatnonzero(run_start_mask(pairs))
        texts = pairs[first] >> TERM_BITS
        terms = pairs[first] & (1 << TERM_BITS) - 1
        return texts, terms, np.diff(first, append=len(pairs))
