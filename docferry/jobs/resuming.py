"""Helpers for running a long job in batches of whole splits so it can be stopped and resumed."""

from collections.abc import Iterator
from dataclasses import replace

from docferry.jobs.tables import repartition_by_split
from docferry.sources.files import Location
from docferry.sources.table import Table

# A batch ends at 1/16 of the splits or at this many bytes, whichever comes first.
STEP_BYTES = 64 * 2**30
MIN_STEPS = 16


def ensure_partitioned_by_split(table: Table, staging_path: str) -> Table:
    """Return the table if it is partitioned by split, else a partitioned copy at ``staging_path``.

    The copy is written once and reused by later runs, so each batch scans only the data it copies.
    """
    if table.in_key_order:
        return table
    if staged_table := Table.find(table.spark, staging_path):
        return staged_table
    draft_table = Table.draft(
        table.spark, staging_path, table.schema, table.layout.boundaries
    )
    folders = {
        split: table.full_path(name) for split, name in table.split_folders.items()
    }
    shallow_clone = replace(
        draft_table, base=table.full_path(table.base), split_folders=folders
    )
    return repartition_by_split(shallow_clone).publish()


def iter_split_batches(
    table: Table, start_split: int, max_splits: int | None, step_bytes: int
) -> Iterator[range]:
    """Yield batches of consecutive splits for one run of a resumable job, from ``start_split``."""
    if step_bytes < 1 or (max_splits or 0) < 0:
        raise ValueError("step_bytes must be positive and max_splits not negative")
    n_splits = table.layout.count
    end_split = (
        n_splits if max_splits is None else min(n_splits, start_split + max_splits)
    )
    n_bytes = 0
    for split in range(start_split, end_split):
        folder = table.full_path(table.split_folders.get(split))
        n_bytes += Location(table.spark, folder).size() if folder else 0
        batch = range(start_split, split + 1)
        if (
            n_bytes >= step_bytes
            or len(batch) * MIN_STEPS >= n_splits
            or batch.stop == end_split
        ):
            yield batch
            start_split, n_bytes = batch.stop, 0
