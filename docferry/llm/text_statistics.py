"""Language-agnostic statistics that measure how closely a text resembles prose."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from docferry.llm.words import Words, distinct, text_udf

STATISTICS = (
    "n_chars",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "space_share",
    "n_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "n_lines",
    "words_per_line",
    "sentence_line_share",
    "repeated_line_share",
)

_CHAR_CLASSES = _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SPACE, _SYMBOL = range(6)
# Sentence-ending punctuation, followed by the other punctuation common in prose.
_SENTENCE_ENDS = '.!?…。！？؟।"”»'
_INNER_PUNCTUATION = ",;:'-()’“«¿¡、，"
_SHORT_WORD_BYTES = 3


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` for the full text. All are 0 for null or empty text."""
    return text_udf(measure, ", ".join(f"{name} double" for name in STATISTICS))(text)


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the statistics for a batch of non-null texts."""
    stats = (
        _compute_char_stats(texts)
        | _compute_word_stats(Words(texts, fold_case=True))
        | _compute_line_stats(texts)
    )
    n_non_space_chars = stats["n_chars"] * (1 - stats["space_share"])
    stats["mean_word_length"] = _safe_ratio(n_non_space_chars, stats["n_words"])
    stats["words_per_line"] = _safe_ratio(stats["n_words"], stats["n_lines"])
    return pa.StructArray.from_arrays(
        [stats[name] * 1.0 for name in STATISTICS], STATISTICS
    )


def _compute_char_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<i4")
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _character_class(chr(cp)) for cp in unique_code_points
    ]
    classes_per_text = np.split(class_lookup[code_points], np.cumsum(lengths)[:-1])
    counts = np.array(
        [
            np.bincount(classes, minlength=len(_CHAR_CLASSES))
            for classes in classes_per_text
        ]
    ).T
    n_letters = counts[_SMALL] + counts[_CAPITAL]
    return {
        "n_chars": lengths,
        "letter_share": _safe_ratio(n_letters, lengths),
        "capital_share": _safe_ratio(counts[_CAPITAL], n_letters),
        "digit_share": _safe_ratio(counts[_DIGIT], lengths),
        "punctuation_share": _safe_ratio(counts[_PUNCTUATION], lengths),
        "symbol_share": _safe_ratio(counts[_SYMBOL], lengths),
        "space_share": _safe_ratio(counts[_SPACE], lengths),
    }


def _character_class(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _SENTENCE_ENDS + _INNER_PUNCTUATION:
        return _PUNCTUATION
    if character.isupper():
        return _CAPITAL
    return {"L": _SMALL, "M": _SMALL, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _compute_word_stats(words: Words) -> dict[str, np.ndarray]:
    def compute_word_ratio(text_idx: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.bincount(text_idx, minlength=len(words.counts)), words.counts
        )

    term_text_idx, _, term_counts = words.frequencies()
    top_counts = np.zeros_like(words.counts)
    np.maximum.at(top_counts, term_text_idx, term_counts)
    is_consecutive_repeat = (np.diff(words.hashes()) == 0) & (np.diff(words.owner) == 0)
    n_repeated_trigrams = np.array(
        [len(hashes) - len(distinct(hashes)) for hashes in words.shingles(3)]
    )
    return {
        "n_words": words.counts,
        "short_word_share": compute_word_ratio(
            words.owner[words.lengths <= _SHORT_WORD_BYTES]
        ),
        "distinct_word_share": compute_word_ratio(term_text_idx),
        "top_word_share": _safe_ratio(top_counts, words.counts),
        "stutter_share": compute_word_ratio(words.owner[1:][is_consecutive_repeat]),
        "repeated_trigram_share": _safe_ratio(n_repeated_trigrams, words.counts),
    }


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = []
    for text in texts.to_pylist():
        lines = [line for line in map(str.strip, text.split("\n")) if line]
        n_sentence_lines = sum(line[-1] in _SENTENCE_ENDS for line in lines)
        counts.append((len(lines), n_sentence_lines, len(lines) - len(set(lines))))
    n_lines, n_sentence_lines, n_repeated_lines = np.array(counts).T
    return {
        "n_lines": n_lines,
        "sentence_line_share": _safe_ratio(n_sentence_lines, n_lines),
        "repeated_line_share": _safe_ratio(n_repeated_lines, n_lines),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
