"""Session-level helpers: the shared scratch directory, caching and concurrent actions."""

import functools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return _local_temp_folder()


@functools.cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="docferry-")


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/docferry/{unique_name(prefix)}"


def materialize(
    rows: DataFrame, prefix: str, parent_dir: str | None = None
) -> DataFrame:
    """Write rows to the shared directory, or to ``parent_dir`` within it, and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the rows only if they are actually small.
    """
    path = (
        f"{parent_dir}/{unique_name(prefix)}"
        if parent_dir
        else scratch_path(rows.sparkSession, prefix)
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def partition_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose one partition per core, adjusted to hold ``min_rows`` to ``max_rows`` rows each."""
    usable_cores = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(math.ceil(n_rows / max_rows), usable_cores, 1)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan if it has fewer partitions than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across actions. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        # Populate the cache eagerly: actions that start before it is filled get no cache locality.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from metadata rows, using Arrow so the planner knows its size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
