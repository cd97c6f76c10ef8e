"""Tests for CLI commands and exit codes."""

import json

import pytest

from docferry import read_table
from docferry.cli import main
from tests.support import collect_sorted_rows, create_df, write_parquet

ROWS = [("1", "c", {"x": 1, "y": 2}), ("5", "b", None), ("9", "a", {"x": 9, "y": None})]


def test_commands_run_end_to_end(spark, tmp_path, capsys):
    def run_cli(command):
        assert main(command.format(at=tmp_path).split()) == 0
        return capsys.readouterr().out

    data_path = write_parquet(
        create_df(spark, "_id string, field1 string, a struct<x int, y int>", *ROWS)
    )
    run_cli(f"attach {data_path} {{at}}/source --boundaries 5")
    run_cli("export-sorted {at}/source {at}/files --num-split 2 --compression gzip")
    run_cli("presplit {at}/source {at}/clone")
    assert (
        json.loads(run_cli("import {at}/files {at}/clone --tagged"))["n_rejected"] == 0
    )
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/clone")) == ROWS

    run_cli("copy {at}/clone {at}/trimmed --end-key 5 --fields a.x")
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/trimmed")) == [
        ("1", {"x": 1}),
        ("5", None),
    ]
    assert json.loads(run_cli("describe {at}/trimmed"))["boundaries"] == ["5"]

    run_cli("backup {at}/source {at}/backup")
    run_cli("restore {at}/backup {at}/restored --start-key 9")
    run_cli("repair {at}/source {at}/restored")
    run_cli("compact {at}/restored")
    run_cli("export {at}/restored {at}/again")
    assert spark.read.text(f"{tmp_path}/again").count() == len(ROWS)


def test_exits_with_1_on_job_error_and_2_on_usage_error(spark, tmp_path, capsys):
    assert main(["copy", str(tmp_path / "missing"), str(tmp_path / "sink")]) == 1
    assert "there is no table" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="2"):
        main(["export-sorted", "source", "sink"])
