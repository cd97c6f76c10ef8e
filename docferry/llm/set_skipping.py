"""Index- and answer-level skipping for an exact Jaccard join (Wang et al., 2017), run on executors.

Set elements are sorted in one global order. If two sets overlap enough, their first few common
elements (called witnesses here) must fall within a prefix of both, which allows prefix filtering.
"""

import bisect
import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from docferry.llm.words import is_in, ranges

_ELEMENTS_PER_WITNESS = 32
_MAX_WITNESSES = 8


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity of ``numerator / denominator`` and its derived filter bounds."""

    numerator: int
    denominator: int

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-size * self.numerator // self.denominator)

    def overlap(self, size, other_size):
        """Return the minimum overlap that sets of these sizes need to meet the threshold."""
        return -(
            -(size + other_size) * self.numerator // (self.numerator + self.denominator)
        )

    def witnesses(self, size: int) -> int:
        """Return the number of prefix matches a pair requires, given the size of its larger set.

        Any number up to the minimum overlap is exact. Requiring several prunes false positives.
        """
        return min(
            1 + size // _ELEMENTS_PER_WITNESS,
            _MAX_WITNESSES,
            self.smallest_partner(size),
        )

    def prefix(self, size: int) -> int:
        """Return the prefix length that covers a set's witnesses for every possible match."""
        max_match_size = size * self.denominator // self.numerator
        return min(
            size, size - self.smallest_partner(size) + self.witnesses(max_match_size)
        )


def probe_posting_list(
    postings: Iterable[tuple[int, int, int]], threshold: JaccardThreshold
) -> dict[tuple[int, int], int]:
    """Return an element's candidate pairs of set ids, each with its required witness count.

    ``postings`` is the element's sorted posting list of (set size, position in set, set id).
    Postings are grouped into blocks by set size. Blocks below the minimum size are never visited,
    the rest of a block is skipped at its first posting that fails the position filter, and all
    remaining blocks are skipped once the probe itself fails it.
    """
    blocks = [
        list(block)
        for _, block in itertools.groupby(postings, key=lambda posting: posting[0])
    ]
    sizes = [block[0][0] for block in blocks]
    pairs = {}
    for block_idx, size in enumerate(sizes):
        required_witnesses = threshold.witnesses(size)
        first_block = bisect.bisect_left(sizes, threshold.smallest_partner(size))
        for _, position, set_id in blocks[block_idx]:
            for other_block_idx in range(first_block, block_idx + 1):
                remaining = (
                    threshold.overlap(size, sizes[other_block_idx]) - required_witnesses
                )
                if position >= size - remaining:
                    break
                for other_size, other_position, other_id in blocks[other_block_idx]:
                    if other_position >= other_size - remaining:
                        break
                    if set_id != other_id:
                        pairs.setdefault(
                            (min(set_id, other_id), max(set_id, other_id)),
                            required_witnesses,
                        )
    return pairs


class OverlapIndex:
    """An inverted index over sorted sets. ``lookups`` counts element lookups."""

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate(sets)
        order = np.argsort(elements)
        self._elements = elements[order]
        self._owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
        self._count, self.lookups = len(sets), 0

    def overlaps(self, probes: Sequence[np.ndarray]) -> np.ndarray:
        """Return the intersection size of each probe with each indexed set.

        When a probe is similar to the previous one, the previous counts are updated incrementally
        by looking up only the elements that differ.
        """
        counts = np.empty((len(probes), self._count), np.int64)
        previous = probes[0][:0]
        for i, probe in enumerate(probes):
            added = probe[~is_in(probe, previous)]
            removed = previous[~is_in(previous, probe)]
            if len(added) + len(removed) < len(probe):
                counts[i] = counts[i - 1] + self._hits(added) - self._hits(removed)
            else:
                counts[i] = self._hits(probe)
            previous = probe
        return counts

    def _hits(self, elements: np.ndarray) -> np.ndarray:
        self.lookups += len(elements)
        starts = self._elements.searchsorted(elements)
        posting_idx = ranges(
            starts, self._elements.searchsorted(elements, "right") - starts
        )
        return np.bincount(self._owners[posting_idx], minlength=self._count)


def min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id reachable from each row and column of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_ids = np.minimum(
            column_ids, np.where(adjacency, row_ids[:, None], sentinel).min(axis=0)
        )
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, column_ids, sentinel).min(axis=1)
        )
        if np.array_equal(new_row_ids, row_ids):
            return row_ids, column_ids
        row_ids = new_row_ids
