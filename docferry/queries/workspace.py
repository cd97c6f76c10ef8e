"""Access to a query's input tables and a unique shared directory for its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, rand
from pyspark.sql.streaming import StreamingQuery

from docferry.jobs.tables import attach_table
from docferry.operators.layout import Layout, collect_boundaries, layout_from_plan
from docferry.plans.split_points import equal_count_splits
from docferry.queries.inputs import declared_schema
from docferry.runtime import ensure_min_parallelism, scratch_path
from docferry.sources.files import Location

# Number of input batches per streamed table; the stream is restarted before the last batch.
DELIVERIES = 3


class Workspace:
    """Reads ``<data_dir>/<name>.parquet`` and provides output paths unique to this run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir
        self._folder = scratch_path(spark, "query")

    def output(self, name: str) -> str:
        """Return an output path inside the workspace."""
        return f"{self._folder}/{name}"

    def rows(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.load(self._input(name), "parquet", declared_schema(name))

    def texts(self, name: str) -> DataFrame:
        """Read an input table with enough partitions to parse its JSON on every core."""
        return ensure_min_parallelism(self.rows(name))

    def layout(self, name: str) -> Layout:
        """Return the split layout that ``table_splits`` defines for a table."""
        return layout_from_plan(self._listed_splits(name))

    def boundaries(self, name: str) -> list[str]:
        """Return the split boundaries of ``layout``, for use when creating a table."""
        return collect_boundaries(self._listed_splits(name))

    def table(self, name: str, split: bool = False) -> str:
        """Attach an input as a table and return its path. ``split`` applies its listed splits."""
        return self._attached(name, self.boundaries(name) if split else None)

    def evenly_split_table(self, name: str, n_splits: int = 16) -> str:
        """Attach an input as a table with equal-count splits and return its path."""
        boundaries = collect_boundaries(equal_count_splits(self.rows(name), n_splits))
        return self._attached(name, boundaries)

    def stream(
        self, name: str, start_query: Callable[[DataFrame, str], StreamingQuery]
    ) -> None:
        """Replay an input table in arbitrary batches through ``start_query(df, checkpoint)``.

        The query is stopped before the last batch arrives and then restarted.
        """
        staging_dir = Location(self.spark, self.output("deliveries"))
        source_dir = Location(self.spark, self.output("inbox"))
        batched_df = self.texts(name).withColumn(
            "delivery", floor(rand(seed=0) * DELIVERIES)
        )
        batched_df.write.partitionBy("delivery").parquet(str(staging_dir))
        batch_dirs = [
            folder for folder in staging_dir.names() if folder.startswith("delivery=")
        ]
        max_files = max(
            (len((staging_dir / folder).names()) for folder in batch_dirs), default=1
        )

        source_dir.make_folder()
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files, recursiveFileLookup=True
        )
        stream_df = reader.schema(declared_schema(name)).parquet(str(source_dir))
        for pending_dirs in (batch_dirs[:-1], batch_dirs[-1:]):
            for folder in pending_dirs:
                (staging_dir / folder).move_to(source_dir / folder)
            start_query(stream_df, self.output("checkpoint")).awaitTermination()

    def _attached(self, name: str, boundaries: list[str] | None) -> str:
        path = self.output(name)
        attach_table(
            self.spark, self._input(name), path, boundaries, declared_schema(name)
        )
        return path

    def _listed_splits(self, name: str) -> DataFrame:
        return self.rows("table_splits").filter(col("table_name") == name)

    def _input(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
