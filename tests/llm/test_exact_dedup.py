"""Tests for exact deduplication against a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricewright.llm import exact_dedup, queries
from pricewright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from pricewright.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_multiset,
    run_corpus_sql,
    documents,
)
from tests.support import settings

SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def reference_exact_dedup(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), i == ids.index(keep_id))
            for i, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_edge_case_rows_match_reference(awkward_docs, keep, choose):
    assert collect_multiset(
        find_exact_duplicates(awkward_docs, keep=keep).drop("text_hash")
    ) == reference_exact_dedup(EDGE_CASE_ROWS, choose)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("checksums_collide", [False, True])
def test_groups_duplicates_by_content_across_partitions_and_batches(
    spark, monkeypatch, checksums_collide
):
    if checksums_collide:
        monkeypatch.setattr(
            exact_dedup, "_checksum", lambda content: F.length(content).cast("long")
        )
    rows = [
        (
            doc_id,
            "Same opening. " * 9 + ("hot" if doc_id % 3 == 0 else str(doc_id % 170)),
        )
        for doc_id in range(600)
    ]
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert collect_multiset(
            find_exact_duplicates(documents(spark, rows)).drop("text_hash")
        ) == reference_exact_dedup(rows, min)


@pytest.mark.usefixtures("either_size")
def test_retained_rows_are_unchanged(awkward_docs):
    deduplicated_df = drop_exact_duplicates(awkward_docs)
    assert deduplicated_df.columns == awkward_docs.columns
    assert collect_multiset(deduplicated_df, 2) == Counter(
        set(EDGE_CASE_ROWS) - {(2, ""), (None, "A Repeated Row\nof three\nlines")}
    )


def test_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    assert collect_multiset(
        queries.exact_duplicate_groups(spark, medium_dir)
    ) == Counter(run_corpus_sql(medium_dir, EXACT_DUPLICATE_GROUPS))
