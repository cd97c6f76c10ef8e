"""Range-partition rows evenly across tasks, using a sample of only the key column.

``repartitionByRange`` would rescan every column for its sample, not expose its boundaries and take
the partition count from a session setting. Sampling affects only load balance, never results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docferry.operators.layout import ListedLayout, can_be_listed
from docferry.runtime import partition_count

RANGE = "_range"

# The session setting for how many documents one task writes. Lower it for very large documents.
DOCS_PER_TASK_CONF = "spark.docferry.docsPerTask"
DEFAULT_DOCS_PER_TASK = 1_000_000
# Cores are left idle rather than given fewer documents than this.
MIN_DOCS_PER_TASK = 2_000

MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 256
MAX_SAMPLES = 2_000_000


@dataclass(frozen=True)
class KeyDistribution:
    """Skewed ``hot_keys`` that each fill at least half a task, and balanced ``ranges`` for the rest.

    ``splits`` are boundaries for a new table; their number does not depend on the cluster.
    """

    ranges: ListedLayout
    splits: ListedLayout
    hot_keys: list[str]

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition rows by key range, adding the range number as ``_range``."""
        return self.ranges.assign(df, into=RANGE).repartitionById(
            self.ranges.count, RANGE
        )


def estimate_key_distribution(keys: DataFrame, n_rows: int) -> KeyDistribution:
    """Estimate the distribution by sampling a single column of about ``n_rows`` non-null keys."""
    spark = keys.sparkSession
    docs_per_task = int(spark.conf.get(DOCS_PER_TASK_CONF, str(DEFAULT_DOCS_PER_TASK)))
    n_ranges = min(
        partition_count(spark, n_rows, MIN_DOCS_PER_TASK, docs_per_task), MAX_RANGES
    )
    fraction = min(1.0, min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES) / max(n_rows, 1))
    # The sample stays in Arrow buffers; only hot keys and boundaries become Python strings.
    sample = keys.sample(fraction=fraction, seed=0).toArrow().column(0).sort()
    distinct_keys, counts = pc.value_counts(sample).flatten()

    hot_key_threshold = fraction * max(n_rows / n_ranges, MIN_DOCS_PER_TASK) / 2
    hot_keys = distinct_keys.filter(pc.greater_equal(counts, hot_key_threshold))
    other_keys = sample.filter(pc.invert(pc.is_in(sample, hot_keys)))
    n_splits = min(math.ceil(n_rows / docs_per_task), n_ranges)
    return KeyDistribution(
        _build_quantile_layout(other_keys, n_ranges),
        _build_quantile_layout(other_keys, n_splits),
        hot_keys.to_pylist(),
    )


def _build_quantile_layout(sample: pa.ChunkedArray, n_splits: int) -> ListedLayout:
    if len(sample) == 0 or n_splits < 2:
        return ListedLayout()
    boundaries = sample.take(
        np.arange(1, n_splits) * len(sample) // n_splits
    ).to_pylist()
    while not can_be_listed(boundaries):
        boundaries = boundaries[1::2]
    return ListedLayout(boundaries)
