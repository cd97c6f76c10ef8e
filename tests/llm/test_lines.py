from docferry.llm import drop_repeated_lines
from tests.llm import corpus

FOOTER = "All rights reserved"


def collect_cleaned_rows(spark, rows, **options):
    cleaned_rows = drop_repeated_lines(
        corpus.make_documents(spark, rows), **options
    ).collect()
    return sorted(map(tuple, cleaned_rows), key=repr)


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (1, f"{FOOTER}\nfirst own line\n{FOOTER}\nshort"),
        (2, f"second own line\n\t {FOOTER.upper()}\r\nshort\n"),
        (3, f"{FOOTER}\n{FOOTER}"),
        (4, "ÉCOLE NORMALE\nsaid twice here\nsaid twice here"),
        (5, "école normale\n" + "😀" * 9),
        (6, "😀" * 9),
    ]
    assert collect_cleaned_rows(spark, rows) == [
        (1, rows[0][1], 4, 0),
        (2, "second own line\nshort\n", 4, 1),
        (3, "", 2, 2),
        (4, rows[3][1], 3, 0),
        (5, rows[4][1], 2, 0),
        (6, rows[5][1], 1, 0),
    ]


def test_threshold_counts_distinct_documents(spark):
    rows = [(1, f"{FOOTER}\n{FOOTER}"), (2, FOOTER), (2, FOOTER)]
    assert [row[3] for row in collect_cleaned_rows(spark, rows, min_documents=3)] == [
        0,
        0,
        0,
    ]
    assert [row[3] for row in collect_cleaned_rows(spark, rows, keep_first=False)] == [
        2,
        1,
        1,
    ]


def test_handles_null_and_duplicate_ids_and_texts(spark):
    rows = [(None, FOOTER), (7, FOOTER), (8, f"a\n{FOOTER}"), (8, f"{FOOTER}\nb")]
    rows += [(9, None), (9, "")]
    assert collect_cleaned_rows(spark, rows) == [
        (7, FOOTER, 1, 0),
        (8, "a", 2, 1),
        (8, "b", 2, 1),
        (9, "", 1, 0),
        (9, None, 1, 0),
        (None, "", 1, 1),
    ]


def test_handles_line_in_every_document_and_very_long_text(spark):
    unique_lines = [f"line number {line_number}" for line_number in range(30_000)]
    rows = [(doc_id, FOOTER) for doc_id in range(1, 2000)] + [
        (2000, f"\n{FOOTER}\n".join(unique_lines))
    ]
    texts = {row[0]: row[1] for row in collect_cleaned_rows(spark, rows) if row[1]}
    assert texts == {1: FOOTER, 2000: "\n".join(unique_lines)}


def test_preserves_columns_handles_empty_input_and_avoids_python_udfs(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, [(1, FOOTER, 9)], ", n_lines long")
    )
    result_df = drop_repeated_lines(docs)
    corpus.assert_columns_preserved(docs, result_df)
    assert result_df.first().n_lines == 1
    assert "Python" not in corpus.executed_plan(result_df)
    assert collect_cleaned_rows(spark, []) == []
