"""Compare a source with its replica on their common fields.

Equality is defined by ``functions.fingerprints``. Only keys and hashes are shuffled, unless the
caller requests full documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    format_string,
    when,
)

from docferry.functions.fingerprints import field_fingerprint, row_hash
from docferry.functions.keys import KEY
from docferry.functions.schemas import intersect_schemas
from docferry.operators.layout import Layout

# The diff status column and its values: source only, replica only, or in both but different.
STATUS = "_status"
MISSING = "missing"
EXTRA = "extra"
CHANGED = "changed"


def _join_mismatches(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Full outer join on the key, keeping rows where ``_ours`` and ``_theirs`` differ."""
    source_hash = col("_ours")
    replica_hash = col("_theirs")
    status = (
        when(replica_hash.isNull(), MISSING)
        .when(source_hash.isNull(), EXTRA)
        .otherwise(CHANGED)
    )
    joined = source.join(replica, KEY, "full")
    return joined.filter(~source_hash.eqNullSafe(replica_hash)).withColumn(
        STATUS, status
    )


def diff_documents(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each mismatched key, its ``status`` and, if changed, the sorted ``changed_fields``."""
    common_schema = intersect_schemas(source.schema, replica.schema)
    fields = sorted(
        (field for field in common_schema if field.name != KEY),
        key=lambda field: field.name,
    )
    hashes = array(*map(field_fingerprint, fields)).cast("array<bigint>")
    mismatches = _join_mismatches(
        source.select(KEY, hashes.alias("_ours")),
        replica.select(KEY, hashes.alias("_theirs")),
    )
    changed_fields = [
        when(col("_ours")[index] != col("_theirs")[index], field.name)
        for index, field in enumerate(fields)
    ]
    return mismatches.select(
        KEY,
        col(STATUS).alias("status"),
        when(col(STATUS) == CHANGED, concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def compute_changeset(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the documents to upsert and keys to delete to sync the replica, with ``_status``."""
    fingerprint = row_hash(intersect_schemas(source.schema, replica.schema))
    mismatches = _join_mismatches(
        source.withColumn("_ours", fingerprint),
        replica.select(KEY, fingerprint.alias("_theirs")),
    )
    return mismatches.drop("_ours", "_theirs")


def compute_split_digests(documents: DataFrame, layout: Layout) -> DataFrame:
    """Return ``n_docs`` and an order-independent ``digest`` of the documents in every split."""
    hashed = documents.select(KEY, row_hash(documents.schema).alias("hash"))
    split_hashes = (
        layout.assign(hashed)
        .groupBy("split_no")
        .agg(count("*").alias("n_docs"), bit_xor("hash").alias("hash"))
    )
    return layout.with_empty_splits(split_hashes, zeros=["n_docs", "hash"]).select(
        "split_no",
        "n_docs",
        format_string("%016x%016x", "n_docs", "hash").alias("digest"),
    )


def compare_digests(source: DataFrame, replica: DataFrame, layout: Layout) -> DataFrame:
    """Compare source and replica digests for each split. Only per-split rows are shuffled."""
    common_schema = intersect_schemas(source.schema, replica.schema)
    source_digests = compute_split_digests(source.to(common_schema), layout).toDF(
        "split_no", "n_source", "source_digest"
    )
    replica_digests = compute_split_digests(replica.to(common_schema), layout).toDF(
        "split_no", "n_replica", "replica_digest"
    )
    return source_digests.join(replica_digests, "split_no").select(
        "split_no",
        "n_source",
        "n_replica",
        "source_digest",
        "replica_digest",
        (col("source_digest") == col("replica_digest")).alias("in_sync"),
    )
