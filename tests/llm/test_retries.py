"""Test that multi-pass operators return the same result when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext

from docferry import llm
from tests.llm import corpus

OPERATORS = {
    "passages": lambda docs: llm.remove_repeated_passages(
        docs, window=10, block_bytes=8_000
    ),
    "packing": lambda docs: llm.pack_by_retrieval(
        docs, "byte_bpe_50k.json", 1, shard_bytes=8_000
    ),
    "near copies": llm.jaccard_components,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def reverse_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch[::-1]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    texts = [
        corpus.replace_random_words(corpus.generate_random_text(n % 20, 80), n % 2, n)
        for n in range(60)
    ]
    docs = corpus.make_documents(spark, enumerate(texts))
    flaky_df = docs.mapInArrow(reverse_and_fail_first_attempt, docs.schema)
    assert sorted(OPERATORS[name](flaky_df).collect()) == sorted(
        OPERATORS[name](docs).collect()
    )
