"""Exact top-k search by inner product.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task handles one (block,
shard) cell: it indexes the shard with ``SortedLists``, streams the query block through it, and emits the top ``k``
candidates per query. The candidates are then merged into a global top ``k``.

Every query is replicated to every shard, so shards are as large as task memory allows. Shorter lists are faster to
search, so each task splits its shard across several ``SortedLists`` indexes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    sizes_to_offsets,
    get_parent_indices,
    iter_sorted_groups,
)
from pricewright.llm.corpus import rename_by_position, compute_shard_count
from pricewright.llm.sorted_lists import SortedLists
from pricewright.operators.ranking import top_k_per_group
from pricewright.storage.location import materialize

_FEWEST_SHARD_VECTORS = 500
# Each component takes 20 bytes in the sorted lists, so a shard uses about 80 MB regardless of vector dimension.
_SHARD_COMPONENTS = 1 << 22
_LIST_ENTRIES = 8_192
# The inner product of two vectors within this squared L2 norm fits in int64.
_MOST_SQUARED_LENGTH = 2.0**62


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``. Values that are null, non-finite or overflow int64 become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    shard_vectors: int = 65_536,
    block_queries: int = 200_000,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` vectors with the largest inner product per query.

    Both inputs hold ids and integer arrays; see ``quantise``. Ranks start at 1, and ties are broken by ascending id. If
    there are fewer than ``k`` vectors, all are returned. ``skip_own`` excludes the vector with the same id as the
    query.

    A row is dropped if its id, vector or any component is null, or if the vector's L2 norm exceeds ``2**31``, where
    scores could overflow. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically largest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors_df, queries_df = (
        materialize(_select_valid_vectors(df, id_col, vector_col))
        for df in (vectors, queries)
    )
    n_vectors, n_dimensions = vectors_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    max_shard_vectors = min(shard_vectors, -(-_SHARD_COMPONENTS // (n_dimensions or 1)))
    n_shards = compute_shard_count(
        vectors_df, n_vectors, max_shard_vectors, _FEWEST_SHARD_VECTORS
    )
    n_blocks = max(1, -(-queries_df.count() // block_queries))

    def replicate_to_cells(df: DataFrame, is_query: bool) -> DataFrame:
        n_buckets, n_replicas = (
            (n_blocks, n_shards) if is_query else (n_shards, n_blocks)
        )
        bucket = F.pmod(F.xxhash64("id"), F.lit(n_buckets))
        replica = F.col("other")
        block, shard = (bucket, replica) if is_query else (replica, bucket)
        replicated_df = df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        cell = (block * n_shards + shard).cast("int")
        return replicated_df.select(
            cell.alias("cell"), F.lit(is_query).alias("asks"), "id", "vector"
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell_batches in iter_sorted_groups(batches, "cell"):
            for results in _search_cell(cell_batches, k, skip_own):
                yield pa.record_batch(
                    list(results), names=["query_id", "vec_id", "score"]
                )

    candidates_df = (
        replicate_to_cells(vectors_df, False)
        .unionByName(replicate_to_cells(queries_df, True))
        .repartitionById(n_shards * n_blocks, "cell")
        .sortWithinPartitions("cell", "asks", "id")
        .mapInArrow(search_partition, "query_id long, vec_id long, score long")
    )
    top_k_df = top_k_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    renamed_df, (row_id, vector) = rename_by_position(df, id_col, vector_col)
    # A null component makes the sum null, so the norm filter also drops those rows.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        renamed_df.select(
            row_id.cast("long").alias("id"), vector.cast("array<long>").alias("vector")
        )
        .filter(F.col("id").isNotNull() & (squared_norm <= _MOST_SQUARED_LENGTH))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _search_cell(
    parts: Iterable[pa.RecordBatch], k: int, skip_own: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the search results for one cell. The input must be sorted so that vectors precede queries."""
    indexes = []
    for is_query, batches in iter_sorted_groups(parts, "asks"):
        if not is_query:
            shard = pa.concat_batches(list(batches))
            n_dimensions = pc.max(pc.list_value_length(shard["vector"])).as_py()
            chunks = (
                shard.slice(start, _LIST_ENTRIES)
                for start in range(0, shard.num_rows, _LIST_ENTRIES)
            )
            indexes = [
                SortedLists(
                    chunk["id"].to_numpy(), _to_matrix(chunk["vector"], n_dimensions)
                )
                for chunk in chunks
            ]
        elif indexes:
            for batch in batches:
                query_matrix = _to_matrix(batch["vector"], indexes[0].n_dimensions)
                for index in indexes:
                    yield from index.search(
                        batch["id"].to_numpy(), query_matrix, k, skip_own
                    )


def _to_matrix(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix. Extra components are dropped, as they would be multiplied by zero."""
    offsets = sizes_to_offsets(pc.list_value_length(vectors).to_numpy())
    row_idx = get_parent_indices(offsets)
    col_idx = np.arange(len(row_idx)) - offsets[row_idx]
    matrix = np.zeros((len(vectors), n_dimensions), np.int64)
    matrix[row_idx[col_idx < n_dimensions], col_idx[col_idx < n_dimensions]] = (
        vectors.flatten().to_numpy()[col_idx < n_dimensions]
    )
    return matrix
