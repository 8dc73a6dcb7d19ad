"""Test SimHash, vantage-point tree search and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pricewright.llm import queries, vantage_tree
from pricewright.llm.components import connected_components, spanning_forest_edges
from pricewright.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_pairs,
)
from pricewright.llm.vantage_tree import (
    VantageIndex,
    VantageTree,
    build_block_masks,
    hamming_distance,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_multiset,
    run_corpus_sql,
    documents,
    generate_text,
    split_words,
)
from tests.support import table, collect_tuples


def reference_simhash(text, shingle_size=3):
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(
                " ".join(words[start : start + shingle_size]).encode(), 42
            )
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def reference_near_dedup(rows, shingle_size=3, max_distance=2):
    fingerprints = [reference_simhash(text, shingle_size) for _, text in rows]
    roots = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )
    doc_components = sorted(
        (
            (doc_id, roots[fingerprint])
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_doc_ids = {component: doc_id for doc_id, component in doc_components}
    return [
        (doc_id, fingerprint, min_doc_ids.get(roots[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def collect_with_unsigned_fingerprints(result):
    return Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in result.collect()
    )


def generate_clustered_points(seed, n_points):
    """Generate uniformly random fingerprints, near neighbours of them, and one dense cluster."""
    rng = np.random.default_rng(seed)
    uniform = rng.integers(-(2**63), 2**63, n_points // 3)
    bit_flips = np.int64(1) << rng.integers(0, 64, (3, len(uniform)))
    neighbours = (
        uniform
        ^ bit_flips[0]
        ^ bit_flips[1] * (uniform % 2)
        ^ bit_flips[2] * (uniform % 3 == 0)
    )
    return np.unique(
        np.concatenate(
            [uniform, neighbours, uniform[0] ^ rng.integers(0, 2**13, n_points // 3)]
        )
    )


def find_pairs_within_distance(points, max_distance):
    a, b = np.nonzero(
        np.triu(hamming_distance(points[:, None], points) <= max_distance, 1)
    )
    return sorted(zip(points[a].tolist(), points[b].tolist()))


def mean_leaf_visits_per_query(tree, points, slack):
    return sum(
        len(leaves) for _, leaves, _ in tree.leaves_near(points, 2, slack)
    ) / len(points)


@pytest.mark.parametrize("reach", [0, 1, 2, 5])
def test_index_range_search_matches_brute_force(monkeypatch, reach):
    monkeypatch.setattr(vantage_tree, "_FRONTIER", 5_000)
    points = generate_clustered_points(reach, 2_000)
    pairs = [
        pair
        for a, b in VantageIndex(points, reach).neighbours(points)
        for pair in zip(a[a < b], b[a < b])
    ]
    assert sorted(pairs) == find_pairs_within_distance(points, reach)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    tree = VantageTree.build(points, build_block_masks(10), 2)
    assert mean_leaf_visits_per_query(tree, points, slack=2) < 0.04 * tree.n_leaves


def test_distance_bounds_accumulate_across_levels():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 2**18)
    tree = VantageTree.build(points, build_block_masks(14), 2)
    visits_slack_0, visits_slack_1, visits_slack_2 = (
        mean_leaf_visits_per_query(tree, points[:2_000], slack) for slack in range(3)
    )
    assert (
        visits_slack_0 < 1.2 and visits_slack_1 < 1 + 14 and visits_slack_2 < 14**2 / 3
    )


def test_block_masks_are_disjoint():
    for depth in range(65):
        masks = build_block_masks(depth).view(np.uint64)
        widths = np.bitwise_count(masks)
        assert len(masks) == depth and (widths % 2 == 1).all()
        assert widths.sum() == np.bitwise_count(np.bitwise_or.reduce(masks))


def test_leaves_stay_balanced_when_cluster_shares_most_blocks():
    rng = np.random.default_rng(0)
    cluster = rng.permutation(2**16)[:10_000] << 44
    points = np.append(rng.integers(-(2**63), 2**63, 20_000), cluster)
    tree = VantageTree.build(points, build_block_masks(20)[:6], 2)
    assert np.bincount(tree.leaf_of(points)).max() < 3 * len(points) / tree.n_leaves


@pytest.mark.parametrize("reach", [2, 3])
def test_finds_cross_shard_pairs_exactly_once(spark, reach):
    points = generate_clustered_points(7, 3_000)
    result = find_near_pairs(
        table(spark, "fingerprint long", points.tolist()), reach, shard_fingerprints=200
    )
    assert sorted(
        tuple(sorted(pair)) for pair in result.collect()
    ) == find_pairs_within_distance(points, reach)


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, spoke) for spoke in range(400, 600)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(
        collect_tuples(connected_components(table(spark, "a long, b long", edges)))
    ) == sorted(expected.items())
    forest = dict(zip(*spanning_forest_edges(*np.array(edges).T)))
    assert forest == {node: root for node, root in expected.items() if node != root}


@pytest.mark.usefixtures("as_if_huge")
def test_near_duplicates_with_large_exact_duplicate_group(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 12, 300)} {generate_text(doc_id, doc_id % 7)}",
        )
        for doc_id in range(120)
    ]
    rows += [(doc_id, generate_text(5, 300).upper()) for doc_id in range(120, 220)]
    result = find_near_duplicates(
        documents(spark, rows), shingle_words=4, max_distance=3, shard_fingerprints=30
    )
    expected = reference_near_dedup(rows, 4, 3)
    assert collect_with_unsigned_fingerprints(result) == Counter(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_edge_case_rows(awkward_docs):
    expected = reference_near_dedup(EDGE_CASE_ROWS)
    assert collect_with_unsigned_fingerprints(
        find_near_duplicates(awkward_docs)
    ) == Counter(expected)
    deduped = drop_near_duplicates(awkward_docs)
    assert deduped.columns == awkward_docs.columns
    assert collect_multiset(deduped, 2) == Counter(
        {
            row
            for row, (doc_id, _, component_id) in zip(EDGE_CASE_ROWS, expected)
            if doc_id == component_id
        }
    )


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_query_matches_reference(spark, medium_dir):
    expected = reference_near_dedup(
        run_corpus_sql(medium_dir, "SELECT doc_id, text FROM documents")
    )
    expected_hex = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
    assert (
        collect_multiset(queries.near_duplicate_groups(spark, medium_dir))
        == expected_hex
    )
