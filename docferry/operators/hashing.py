"""Hash-partition documents by key into a fixed number of partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, pmod

from docferry.functions.expressions import literal_array
from docferry.functions.keys import KEY, java_string_hash


def with_hash_partition(documents: DataFrame, partitions: int) -> DataFrame:
    """Add a JVM-compatible ``key_hash`` and the non-negative ``partition_no``."""
    if partitions < 1:
        raise ValueError(f"partitions must be at least 1, not {partitions}")
    hashed = documents.withColumn("key_hash", java_string_hash(col(KEY)))
    return hashed.withColumn("partition_no", pmod("key_hash", lit(partitions)))


def with_partition_size(df: DataFrame) -> DataFrame:
    """Add ``partition_docs``, the row count per ``partition_no``. Only the counts are shuffled."""
    sizes = dict(df.groupBy("partition_no").count().collect())
    ordered_sizes = [
        sizes.get(partition_no, 0) for partition_no in range(max(sizes, default=0) + 1)
    ]
    size = get(literal_array(ordered_sizes, "bigint"), col("partition_no"))
    return df.withColumn("partition_docs", size)


def repartition_by_key_hash(documents: DataFrame, partitions: int) -> DataFrame:
    """Apply ``with_hash_partition`` and repartition with ``partition_no`` as the partition ID."""
    return with_hash_partition(documents, partitions).repartitionById(
        partitions, "partition_no"
    )
