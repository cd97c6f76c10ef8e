"""Shared test helpers."""

import contextlib
import datetime
import io
import json
import os
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from docferry import Table, attach_table, copy_table, create_table
from docferry.runtime import create_local_dataframe, scratch_path

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_spark() -> SparkSession:
    """Start a local Spark session that retries a failed task once.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    spark = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts of plain Python values."""
    return rows.toArrow().to_pylist()


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(query).to_arrow_table()


def to_comparison_key(value: object, digits: int | None = None) -> object:
    """Convert a value to a hashable key where NaN equals NaN.

    -0.0 differs from 0.0 unless floats are rounded to ``digits`` significant digits.
    """
    match value:
        case dict():
            return tuple(
                (name, to_comparison_key(item, digits))
                for name, item in sorted(value.items())
            )
        case list() | tuple():
            return ("list", *(to_comparison_key(item, digits) for item in value))
        case float():
            return repr(value) if digits is None else f"{value + 0.0:.{digits}g}"
        case datetime.datetime() if value.tzinfo:
            return value.astimezone(datetime.UTC)
    return value


def assert_same_rows(actual: list, expected: list, digits: int | None = None) -> None:
    """Assert that both lists contain the same rows, counting duplicates and ignoring order."""
    actual_counts = Counter(to_comparison_key(row, digits) for row in actual)
    expected_counts = Counter(to_comparison_key(row, digits) for row in expected)
    unexpected = list(actual_counts - expected_counts)
    lacking = list(expected_counts - actual_counts)
    assert (
        not unexpected and not lacking
    ), f"{unexpected[:3]=!r:.900}\n{lacking[:3]=!r:.900}"


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return create_local_dataframe(spark, rows, schema)


def create_lines_df(spark: SparkSession, *lines: str | dict) -> DataFrame:
    """Create a DataFrame of raw lines in load order, serialising dicts as JSON."""
    rows = [
        (line_id, "load.json", line if isinstance(line, str) else json.dumps(line))
        for line_id, line in enumerate(lines)
    ]
    return create_df(spark, "line_id bigint, file_name string, raw_text string", *rows)


def write_parquet(documents: DataFrame) -> str:
    """Write the documents to a scratch directory as plain Parquet and return its path."""
    path = scratch_path(documents.sparkSession, "test-parquet")
    documents.write.parquet(path)
    return path


def attached_table(documents: DataFrame, boundaries: list[str] | None = None) -> Table:
    """Create a table backed by unsorted Parquet files of the documents."""
    spark = documents.sparkSession
    return attach_table(
        spark, write_parquet(documents), scratch_path(spark, "test-table"), boundaries
    )


def split_table(documents: DataFrame, boundaries: list[str]) -> Table:
    """Create a table that stores the documents in one directory per split."""
    spark = documents.sparkSession
    empty_table = create_table(
        spark, scratch_path(spark, "test-table"), documents.schema, boundaries
    )
    return copy_table(spark, write_parquet(documents), empty_table.path)


def collect_sorted_rows(documents: DataFrame | Table) -> list[tuple]:
    """Collect the documents as tuples sorted by key."""
    df = documents.read() if isinstance(documents, Table) else documents
    return sorted(
        (tuple(row.values()) for row in collect_records(df)), key=lambda row: row[0]
    )


def evaluate_on_texts(
    spark: SparkSession, transform: Callable[[Column], Column], texts: list[str]
) -> list:
    """Apply ``transform`` to each text and return the results in input order."""
    df = create_df(spark, "no int, text string", *enumerate(texts))
    results = collect_records(df.select("no", transform(col("text")).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["no"])]


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def local_path(path: str) -> Path:
    """Convert a path returned by the library to a local path for use without Spark."""
    return Path(str(path).removeprefix("file:"))


def read_keys_by_split(table: Table) -> dict[int, list[str]]:
    """Read the keys of each non-empty split in storage order, without Spark."""
    return {
        split: [
            key
            for file in sorted(local_path(f"{table.path}/{split_dir}").glob("part-*"))
            for key in pq.ParquetFile(file).read(["_id"])["_id"].to_pylist()
        ]
        for split, split_dir in sorted(table.split_folders.items())
        if split_dir
    }


def read_export_files(export_dir: str | Path) -> list[list[str]]:
    """Read the lines of each exported part file in filename order, without Spark."""
    files = sorted(local_path(export_dir).glob("part-*"))
    return [file.read_bytes().decode().split("\n")[:-1] for file in files]
