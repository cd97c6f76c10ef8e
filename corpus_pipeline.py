"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns, regardless of column names or null values. Every stage handles
text of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from docferry import llm
from docferry.llm import queries
from docferry.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from docferry.runtime import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using rules trained on the labels in ``sf_dir``.

    All rows are kept if there are no labels. Scores depend only on the text, so duplicate rows get
    the same result and ids may be null. Null text is scored as empty text, and rows scoring
    exactly 0.5 are kept.
    """
    return llm.drop_low_quality(docs, queries.train_quality_rules(spark, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A shared line is kept only in the first document that contains it. No rows are dropped, even if
    all their lines are removed, and null or empty text is unchanged. Rows with the same id are
    treated as one document; null ids sort last.
    """
    deduped_df = llm.drop_repeated_lines(
        docs.select("doc_id", "text", *alias_passthrough_columns(docs.columns))
    )
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return restore_passthrough_columns(
        deduped_df, docs.columns, {c: updates[c] for c in updates if c in docs.columns}
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each cluster.

    Documents are linked when their 5-word shingles have a similarity of at least 0.8. Null or blank
    text never matches and is kept, as are rows with a null id. Among rows with the same id, at most
    one is kept: the one with the most shingles.
    """
    return llm.drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id.

    Null is treated as a separate source, and null or empty text counts as zero words. Duplicate
    rows and rows with a null id are sampled like any other, with ties in size broken by a hash.
    """
    return llm.mix_sources(docs, **queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks packed into sequences of related text.

    Null or empty text yields only the end token, and null ids are preserved. Duplicate rows are
    distinguished by ``copy_no``, and ties in relevance are broken by document id.
    """
    return queries.with_checksums(llm.pack_by_retrieval(docs, **queries.PACKING_CONFIG))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
