"""Operators that turn a raw corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a string ``text`` column.
"""

import sys

from pyspark import cloudpickle

from docferry.llm.fingerprints import (
    add_sketches,
    containment,
    distinct_shingles,
    merge_sketches,
    resemblance,
)
from docferry.llm.html_text import extract_main_text
from docferry.llm.jaccard import drop_near_duplicates, jaccard_components
from docferry.llm.lines import drop_repeated_lines
from docferry.llm.mixing import mix_sources, plan_mix
from docferry.llm.neighbours import nearest_neighbours
from docferry.llm.packing import pack_by_retrieval
from docferry.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_quality_rules,
    score_quality,
)
from docferry.llm.substrings import remove_repeated_passages
from docferry.llm.tokens import count_tokens

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "QualityRules",
    "add_sketches",
    "containment",
    "count_tokens",
    "distinct_shingles",
    "drop_low_quality",
    "drop_near_duplicates",
    "drop_repeated_lines",
    "extract_main_text",
    "fit_quality_rules",
    "jaccard_components",
    "merge_sketches",
    "mix_sources",
    "nearest_neighbours",
    "pack_by_retrieval",
    "plan_mix",
    "remove_repeated_passages",
    "resemblance",
    "score_quality",
]
