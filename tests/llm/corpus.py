"""Small synthetic test corpora and pure Python reference implementations of the operators."""

import datetime
import itertools
import os
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from docferry.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two\x0bwords",
    "no\u00a0break 東京 😀 é",
    "\n\nend\n",
]

# Names that collide with the operators' temporary columns or need special handling.
CONFLICTING_COLUMN_NAMES = """
    row version line position salt dropped block shard cell draw start expected statistics text_hash
    digest family profile tile count a.b a`b
""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    return create_local_dataframe(
        spark, rows, f"doc_id long, text string {extra_schema}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that an operator must pass through unchanged."""
    seen_at = lit(datetime.datetime(2024, 3, 10, 7, 30, tzinfo=datetime.UTC)).alias(
        "seen_at"
    )
    conflicting_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *conflicting_columns, seen_at, lit(None).cast("string").alias("lang")
    )


def assert_columns_preserved(input_df: DataFrame, result_df: DataFrame) -> None:
    """Assert that the columns from ``with_conflicting_columns`` keep their positions and values."""
    assert result_df.columns[: len(input_df.columns)] == input_df.columns
    names = [*CONFLICTING_COLUMN_NAMES, "seen_at", "lang"]
    before = input_df.first()
    after = result_df.first()
    assert [after[name] for name in names] == [before[name] for name in names]


def generate_random_text(
    seed: int, n_words: int, prefix: str = "w", vocabulary: int = 5000
) -> str:
    """Generate a reproducible sequence of random words that differs between seeds."""
    rng = random.Random(seed)
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_components(
    rows, width: int, threshold_percent: int
) -> dict[int, tuple[int, int, int]]:
    """Return (shingle count, component id, degree) per document, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    roots, degrees = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for a, b in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([roots[a], roots[b]])
            if low < high:
                roots = {
                    node: low if root == high else root for node, root in roots.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    }


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name: str, texts) -> list[list[int]]:
    """Return token ids from encoding each text directly with the tokenizer, without chunking."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
