"""Test top-k inner product search against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import queries, top_k
from pricewright.llm.queries_sql import NEAREST_EMBEDDINGS
from pricewright.llm.sorted_lists import SortedLists
from pricewright.llm.top_k import quantise, top_inner_products
from tests.llm.samples import collect_multiset, run_corpus_sql, with_conflicting_columns
from tests.support import table, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_vectors, k, exclude_self=True):
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if not (exclude_self and vec_id == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize("largest", [1, 200, 2**28])
@pytest.mark.parametrize(
    ("n_rows", "width"), [(1, 3), (5, 2), (6, 4), (7, 0), (201, 6)]
)
def test_single_shard_with_many_ties_or_large_values(n_rows, width, largest):
    matrix = np.random.default_rng(n_rows).integers(
        -largest, largest + 1, (n_rows, width)
    )
    ids = np.arange(n_rows) * 3
    result = [
        row
        for batch in SortedLists(ids, matrix).search(ids, matrix, 4, True)
        for row in zip(*batch)
    ]
    rows = list(zip(ids.tolist(), matrix.tolist()))
    assert sorted(result) == sorted(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows, 4)
    )


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    matrix = np.random.default_rng(0).integers(-5, 6, (1000, 8))
    matrix[[17, 400]] = 100
    _, rows, depths = SortedLists(np.arange(1000), matrix).winners(
        np.ones((1, 8)), np.zeros((1, 1000), bool), 2
    )
    assert (rows.tolist(), depths.tolist()) == ([17, 400], [250, 250])


@pytest.mark.parametrize("skip_own", [True, False])
def test_multiple_shards_and_query_blocks_with_duplicate_vectors(spark, skip_own):
    matrix = np.random.default_rng(1).integers(-9, 10, (300, 5))
    matrix[::3] = 6
    rows = list(enumerate(matrix.tolist()))
    vectors = table(spark, VECTOR_SCHEMA, rows)
    query_vectors = table(spark, VECTOR_SCHEMA, rows[::7])
    result = top_inner_products(
        vectors, query_vectors, 5, skip_own=skip_own, shard_vectors=70, block_queries=20
    )
    assert sorted(collect_tuples(result)) == list(
        brute_force_top_k(rows, rows[::7], 5, skip_own)
    )


def test_high_dimensional_shards_split_across_multiple_sorted_list_indexes(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "_SHARD_COMPONENTS", 4_000)
    monkeypatch.setattr(top_k, "_LIST_ENTRIES", 16)
    rows = list(enumerate(np.random.default_rng(2).integers(-1, 2, (250, 40)).tolist()))
    result = top_inner_products(
        table(spark, VECTOR_SCHEMA, rows), table(spark, VECTOR_SCHEMA, rows[::9]), 5
    )
    assert sorted(collect_tuples(result)) == list(brute_force_top_k(rows, rows[::9], 5))


def test_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [0.25, 1.0, 9.0]),
        (4, [0.0, 7.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (10, [1e9]),
        (None, [1.0]),
    ]
    embeddings = table(
        spark, "vec_id long, embedding array<float>", valid_rows + invalid_rows
    )
    vectors = with_conflicting_columns(
        embeddings.withColumn("vector", quantise(F.col("embedding")))
    )
    expected = [(1, [256, -1]), (2, [128]), (3, []), (4, [64, 256, 2304])]
    assert sorted(collect_tuples(top_inner_products(vectors, vectors, 5))) == list(
        brute_force_top_k(expected, expected, 5)
    )


def test_empty_vectors_or_queries(spark):
    vectors = table(spark, VECTOR_SCHEMA, [(1, [1]), (2, [2])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        top_inner_products(vectors, empty_df, 1)
        .union(top_inner_products(empty_df, vectors, 1))
        .isEmpty()
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert collect_multiset(queries.nearest_embeddings(spark, medium_dir)) == Counter(
        run_corpus_sql(medium_dir, NEAREST_EMBEDDINGS)
    )
