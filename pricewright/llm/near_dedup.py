"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated before the search. The upper levels of the tree are built from a sample, and their leaves
define the shards. Each distinct fingerprint is indexed in one home shard and routed as a query to the other shards that
its search radius overlaps. For any pair of shards, queries are routed in one direction only. Each task indexes its
shard with the lower levels of the tree and streams the queries through that index. The sample only affects shard
balance: every pair is found exactly once, regardless of which fingerprints are sampled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    sizes_to_offsets,
    get_parent_indices,
    iter_sorted_groups,
    split_words,
    iter_text_ranges,
)
from pricewright.llm.components import connected_components, spanning_forest_edges
from pricewright.llm.corpus import (
    DOCUMENT_KEY,
    select_texts_with_hash,
    compute_shard_count,
    filter_kept_documents,
)
from pricewright.llm.vantage_tree import (
    VantageIndex,
    VantageTree,
    build_block_masks,
    compute_tree_depth,
)
from pricewright.operators.lookup import salted_join
from pricewright.operators.reshape import repartition_if_small
from pricewright.storage.location import materialize, staged

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_MIN_FINGERPRINTS_PER_SHARD = 2_000
_SAMPLE_PER_SHARD = 64


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text column.

    The text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` consecutive words is
    joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes.
    A text with fewer words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[chunk], shingle_words)
                    for chunk in iter_text_ranges(texts)
                ]
            )
        )

    return fingerprint(text)


def find_near_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    *,
    shard_fingerprints: int = 500_000,
    spanning: bool = False,
) -> DataFrame:
    """Return one ``(a, b)`` row per pair of ``fingerprint`` values within Hamming distance ``max_distance``.

    The fingerprints must be distinct and non-null. The input is scanned several times. If ``spanning`` is set, return
    a reduced set of edges with the same connected components.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("the distance must be between 0 and 64")
    points_df = fingerprints_df.select("fingerprint")
    shard_tree, lower_masks = _build_shard_tree(
        points_df, max_distance, shard_fingerprints
    )

    def route_to_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for point, shard, slack in shard_tree.leaves_near(
                batch["fingerprint"].to_numpy(), max_distance, max_distance
            ):
                home_shard = shard_tree.leaf_of(point)
                columns = {
                    "shard": shard.astype(np.int32),
                    "visits": shard != home_shard,
                    "fingerprint": point,
                }
                yield pa.record_batch({**columns, "slack": slack}).filter(
                    _owns_shard_pair(shard, home_shard)
                )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in iter_sorted_groups(batches, "shard"):
            for pairs in _search_shard(shard_batches, max_distance, lower_masks):
                yield pa.record_batch(
                    list(spanning_forest_edges(*pairs) if spanning else pairs),
                    names=["a", "b"],
                )

    return (
        points_df.mapInArrow(
            route_to_shards, "shard int, visits boolean, fingerprint long, slack short"
        )
        .repartitionById(shard_tree.n_leaves, "shard")
        .sortWithinPartitions("shard", "visits", "fingerprint")
        .mapInArrow(search_partition, "a long, b long")
    )


def find_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_fingerprints: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, text_hash, fingerprint, component_id)`` for every row.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the document's connected component. Null, empty and blank texts have fingerprint 0 and are matched
    like any other text. Rows with a null id still connect other rows; ``component_id`` is null if every id in the
    component is null. Duplicate rows get the same result. Long texts are not truncated, other columns are ignored, and
    empty input yields an empty result.
    """
    texts_df = repartition_if_small(select_texts_with_hash(docs_df, id_col, text_col))
    fingerprints_df = materialize(
        texts_df.select(
            *DOCUMENT_KEY, simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    with staged(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    ) as distinct_df:
        edges_df = find_near_pairs(
            distinct_df,
            max_distance,
            shard_fingerprints=shard_fingerprints,
            spanning=True,
        )
        roots_df = connected_components(edges_df).withColumnRenamed(
            "node", "fingerprint"
        )
        with_root_df = materialize(
            distinct_df.join(roots_df, "fingerprint", "left").withColumn(
                "root", F.coalesce("root", "fingerprint")
            )
        )
    components_df = with_root_df.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    labels_df = salted_join(with_root_df, components_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints_df, labels_df, ["fingerprint"])


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, with all columns unchanged.

    Duplicate rows are kept once. Distinct texts are all kept if they tie on the smallest id, or if every id in their
    component is null.
    """
    clustered_df = find_near_duplicates(
        docs_df,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_col=id_col,
        text_col=text_col,
    )
    return filter_kept_documents(
        docs_df,
        clustered_df.withColumn("kept", F.expr("doc_id <=> component_id")),
        id_col,
        text_col,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_offsets = sizes_to_offsets(n_shingles)
    shingle_to_text = get_parent_indices(shingle_offsets)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(shingle_to_text), _SHINGLE_BATCH_SIZE):
        text_indices = shingle_to_text[start : start + _SHINGLE_BATCH_SIZE]
        first_word = (
            start
            + np.arange(len(text_indices))
            - shingle_offsets[text_indices]
            + word_offsets[text_indices]
        )
        word_columns = [
            words.take(pa.array(first_word + k, mask=n_words[text_indices] <= k))
            for k in range(shingle_words)
        ]
        shingles = pc.binary_join_element_wise(
            *word_columns, " ", null_handling="skip"
        ).cast(pa.binary())
        digests = map(
            xxhash.xxh64_digest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(HASH_SEED),
        )
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        unique_indices, group_starts = np.unique(text_indices, return_index=True)
        bit_counts[unique_indices] += [
            group.sum(axis=0, dtype=np.int32)
            for group in np.split(bits, group_starts[1:])
        ]
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1)
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )


def _build_shard_tree(
    points_df: DataFrame, max_distance: int, shard_fingerprints: int
) -> tuple[VantageTree, np.ndarray]:
    """Return the upper levels of the tree and the block masks for the lower levels.

    The tree is built from a sample of at most ``_SAMPLE_PER_SHARD`` fingerprints per shard.
    """
    n_points = points_df.count()
    depth = math.ceil(
        math.log2(
            compute_shard_count(
                points_df, n_points, shard_fingerprints, _MIN_FINGERPRINTS_PER_SHARD
            )
        )
    )
    upper_masks, lower_masks = np.split(
        build_block_masks(max(depth, compute_tree_depth(n_points))), [depth]
    )
    if not depth:
        return VantageTree([]), lower_masks
    sample_size = _SAMPLE_PER_SHARD * 2**depth
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(n_points)) < sample_size
    sample = (
        points_df.filter(is_sampled)
        .limit(sample_size)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    return VantageTree.build(np.sort(sample), upper_masks, max_distance), lower_masks


def _owns_shard_pair(shard: np.ndarray, home_shard: np.ndarray) -> np.ndarray:
    """Return whether ``shard`` runs the search between the two shards. Each shard owns about half of its pairings."""
    return (shard >= home_shard) == ((shard + home_shard) % 2 == 0)


def _search_shard(
    shard_batches: Iterable[pa.RecordBatch], max_distance: int, block_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matching pairs in one shard.

    The shard's own fingerprints must arrive before queries from other shards. Only the former are held in memory.
    """
    index = None
    for is_cross_shard, batches in iter_sorted_groups(shard_batches, "visits"):
        if not is_cross_shard:
            local_fingerprints = np.concatenate(
                [batch["fingerprint"].to_numpy() for batch in batches]
            )
            index = VantageIndex(local_fingerprints, max_distance, block_masks)
            yield from (
                (a[a < b], b[a < b]) for a, b in index.neighbours(local_fingerprints)
            )
        elif index is not None:
            for batch in batches:
                yield from index.neighbours(
                    batch["fingerprint"].to_numpy(), batch["slack"].to_numpy()
                )
