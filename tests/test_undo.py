"""Tests that loads can be undone in any order, leaving the table as if they had never run."""

import pytest

from docferry import import_json, undo_load
from docferry.errors import SourceNotFoundError
from tests.support import collect_sorted_rows, create_df, create_lines_df, split_table

LOADS = [{"a": 1, "b": 1, "x": 1, "y": 1}, {"b": 2, "y": 2}, {"a": 3, "b": 3}]


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 2, 0)])
def test_undo_matches_replay_of_remaining_loads(spark, order):
    seed = {"a": (0, "kept"), "b": (0, "kept"), "c": (0, "kept")}
    rows = [(key, *values) for key, values in seed.items()]
    table = split_table(
        create_df(spark, "_id string, n int, label string", *rows), ["c", "d"]
    )
    load_dfs = [
        create_lines_df(spark, *[{"_id": k, "n": n} for k, n in load.items()])
        for load in LOADS
    ]
    load_ids = [
        import_json(spark, lines, table.path, undoable=True).load_id
        for lines in load_dfs
    ]
    for step, load_index in enumerate(order, 1):
        reverted = undo_load(spark, table.path, load_ids[load_index]).table
        expected = dict(seed)
        for load in (LOADS[i] for i in sorted(order[step:])):
            expected |= {key: (n, None) for key, n in load.items()}
        assert {row[0]: row[1:3] for row in collect_sorted_rows(reverted)} == expected
    assert reverted.split_folders[1] == table.split_folders[1]
    assert undo_load(spark, table.path, load_ids[0]).table.version == reverted.version
    with pytest.raises(SourceNotFoundError):
        undo_load(spark, table.path, "unknown")
