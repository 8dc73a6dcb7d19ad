"""Test line deduplication against a single-pass, set-based reference implementation."""

import random
from collections import Counter

import pytest

from pricewright.llm import queries
from pricewright.llm.line_dedup import dedup_lines
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_multiset,
    run_corpus_sql,
    documents,
)


def reference_line_dedup(rows, window=3):
    seen, deduped = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        lines, duplicate_indices = (row[1] or "").split("\n"), set()
        for start in range(len(lines) - window + 1):
            window_lines = tuple(lines[start : start + window])
            if window_lines in seen and "".join(window_lines).strip():
                duplicate_indices.update(range(start, start + window))
            seen.add(window_lines)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ]
        deduped[row] = (
            row[0],
            "\n".join(retained_lines),
            len(lines),
            len(duplicate_indices),
        )
    return Counter(deduped[row] for row in rows)


def test_merges_duplicate_windows_into_removed_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny\nb\nc\nd",
        "a\nb\nz\nc\nd",
        "\n\n\n\n",
        "p\nq\nr\np\nq\nr",
        "ab\n\nc",
    ]
    result = (
        dedup_lines(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_spans) for row in result] == [
        (texts[0], []),
        ("x\ny", [(1, 5), (6, 9)]),
        (texts[2], []),
        (texts[3], []),
        ("p\nq\nr", [(3, 6)]),
        (texts[5], []),
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("window", [1, 3])
def test_random_lines_with_skewed_window_match_reference(spark, window):
    rng = random.Random(1)
    lines = ["", " ", "a", "b", "ab", "A", "c", "d"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=9)) + "\nx\ny\nz" * (doc_id % 2))
        for doc_id in range(200)
    ]
    assert collect_multiset(
        dedup_lines(documents(spark, rows), window=window), 4
    ) == reference_line_dedup(rows, window)


def test_edge_case_rows(awkward_docs):
    assert collect_multiset(dedup_lines(awkward_docs), 4) == reference_line_dedup(
        EDGE_CASE_ROWS
    )


def test_empty_input(no_docs):
    assert dedup_lines(no_docs).isEmpty()


def test_query_matches_reference(spark, medium_dir):
    rows = run_corpus_sql(medium_dir, "SELECT doc_id, text FROM documents")
    assert collect_multiset(
        queries.deduplicated_lines(spark, medium_dir), 4
    ) == reference_line_dedup(rows)
