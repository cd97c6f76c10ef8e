"""Quarantine storage for rejected input, so that no data is silently dropped."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docferry.errors import SinkExistsError
from docferry.runtime import unique_name
from docferry.sources.files import Location


def quarantine_root(spark: SparkSession, sink: str) -> str:
    """Return the default parent folder for per-run quarantines, next to the sink."""
    return f"{Location(spark, sink)}.quarantine"


def resolve_quarantine_path(
    spark: SparkSession, sink: str, custom_path: str | None
) -> str:
    """Return a run's quarantine path: ``custom_path``, which must not exist, or a new default."""
    if custom_path is None:
        return f"{quarantine_root(spark, sink)}/{unique_name('run')}"
    if Location(spark, custom_path).exists():
        raise SinkExistsError(f"{custom_path} already exists")
    return str(custom_path)


@contextmanager
def held_back(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path that is moved to ``path`` only if the block succeeds.

    Jobs publish their table inside the block, so a failed run does not publish a quarantine either.
    """
    with Location(spark, path).created_at_once() as staging_path:
        yield str(staging_path)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Atomically write a DataFrame to a new Parquet folder and read it back."""
    with held_back(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))
