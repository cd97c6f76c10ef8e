import itertools

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docferry.llm.words import Words, batch_by_bytes, window_hashes
from tests.llm import corpus

FRAGMENTS = [*" \t\n\x0b\x0c\r\x00\x08\x0e\x1f\x85\xa0aAé", "a" * 7, "a" * 31]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(itertools.chain(*map(corpus.words, texts)))
    assert words.counts.tolist() == [len(corpus.words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
def test_hashing_preserves_shingle_overlap(texts, width):
    hash_sets = map(
        set, Words(pa.array(texts, pa.string()), fold_case=True).shingles(width)
    )
    hashes_and_shingles = [
        (hashes, corpus.shingles(text, width)) for hashes, text in zip(hash_sets, texts)
    ]
    for (hashes, shingles), (other_hashes, other_shingles) in itertools.product(
        hashes_and_shingles, hashes_and_shingles
    ):
        assert len(hashes & other_hashes) == len(shingles & other_shingles)


def test_window_hashes_do_not_collide_for_two_word_vocabulary():
    words = Words(pa.array(map(" ".join, itertools.product("ab", repeat=15))))
    assert len(set(window_hashes(words.hashes(), 15)[words.window_starts(15)])) == 2**15


def test_batches_respect_byte_limit_unless_single_text_exceeds_it():
    batches = batch_by_bytes(pa.array(["ab", None, "cd", "e", "too long", ""]), limit=4)
    assert [batch.to_pylist() for batch in batches] == [
        ["ab", "", "cd"],
        ["e"],
        ["too long"],
        [""],
    ]
