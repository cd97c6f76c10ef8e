"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from docferry.llm.html_text import extract_main_text
from docferry.llm.jaccard import jaccard_components
from docferry.llm.lines import drop_repeated_lines
from docferry.llm.mixing import plan_mix
from docferry.llm.neighbours import nearest_neighbours
from docferry.llm.packing import pack_by_retrieval
from docferry.llm.quality import QualityRules, fit_quality_rules, score_quality
from docferry.llm.substrings import remove_repeated_passages
from docferry.llm.tokens import count_tokens

CONTEXT_LENGTH = 2048
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}
PACKING_CONFIG = {
    "tokenizer": "byte_bpe_50k.json",
    "end_id": 1,
    "sequence_length": CONTEXT_LENGTH,
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of ids that are held out of training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Train quality rules on the labelled documents, excluding the holdout set."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_rules(read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with rules trained on two thirds of the labels."""
    scored = score_quality(
        _texts(spark, data_dir), train_quality_rules(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    return count_tokens(_texts(spark, data_dir), "word_bpe_49k.json").select(
        "doc_id",
        octet_length(_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document and hash the remaining words."""
    deduplicated = remove_repeated_passages(_texts(spark, data_dir), window=50)
    single_spaced = trim(regexp_replace(_text(), r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into full sequences of related text; checksum each chunk's token ids."""
    return with_checksums(
        pack_by_retrieval(_texts(spark, data_dir), **PACKING_CONFIG)
    ).drop("token_ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed chunks so that a data loader can verify their token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    packing_columns = "doc_tokens", "sequence_id", "offset", "copy_no", "token_ids"
    return chunks.select("doc_id", "start", "length", checksum, *packing_columns)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, find the top 20 of all embeddings by inner product."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping them in the first; hash the remaining text."""
    deduplicated = drop_repeated_lines(
        _texts(spark, data_dir), min_documents=2, min_length=10
    )
    digest = sha2(_text(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every HTML page."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with source weights 5:2:1 and at most two epochs."""
    plan = plan_mix(read(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_size = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(_texts(spark, data_dir), width=4, similarity=0.85)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _text() -> Column:
    return coalesce("text", lit(""))
