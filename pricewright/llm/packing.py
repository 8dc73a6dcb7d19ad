"""Pack document pieces into sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap of exactly g free tokens. Each piece is assigned to the sequence
that minimises the sum of N(g)^2. This favours exact fits and keeps a variety of gap sizes available for later pieces.

The original online algorithm targets unbounded streams and may open a sequence just to make its gap size available.
Here all pieces are known up front, so they are processed longest first and a sequence is opened only when a piece fits
nowhere else. Pieces are randomly partitioned into shards of bounded size, so each shard follows the length distribution
of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.llm.batches import iter_sorted_groups
from pricewright.llm.corpus import rename_by_position, compute_shard_count
from pricewright.storage.location import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
# Each shard wastes about one sequence, so the extra parallelism is not worth it below this size.
_MIN_PIECES_PER_SHARD = 10_000


class SumOfSquaresPacker:
    """Bin packer that tracks the open sequences of a single shard."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity, np.int64)
        self._n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset within it."""
        gap = self._best_gap(length)
        if gap is None:
            sequence_index = self._n_sequences
            gap = self._capacity
            self._n_sequences += 1
        else:
            sequence_index = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._with_gap[gap - length].append(sequence_index)
            self._counts[gap - length] += 1
        return sequence_index, self._capacity - gap

    def _best_gap(self, length: int) -> int | None:
        """Return the gap that minimises the sum of squares (the smallest on ties), or None if no gap fits."""
        remainders = np.flatnonzero(self._counts[length:])
        if not len(remainders):
            return None
        cost_deltas = (1 - 2 * self._counts[remainders + length]) + (
            1 + 2 * self._counts[remainders]
        ) * (remainders > 0)
        return int(remainders[cost_deltas.argmin()]) + length


def pack_pieces(
    pieces_df: DataFrame, *, capacity: int = 1024, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each row of ``pieces_df`` a ``sequence_id`` and an ``offset`` within that sequence.

    ``length`` must be between 1 and ``capacity``, as in the output of ``tokenize_into_pieces``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all other columns pass through unchanged, including nulls.
    Pieces within a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive. Duplicate rows
    are packed separately, pieces of equal length are processed in stored order, and empty input yields an empty result.
    """
    pieces_df = pieces_df.drop(*_PLACEMENT_COLUMNS)
    renamed_df, (length,) = rename_by_position(pieces_df, "length")
    # Materialize the generated ids so they stay stable when a downstream task is retried.
    indexed_df = materialize(
        renamed_df.withColumns(
            {"size": length.cast("long"), "serial": F.monotonically_increasing_id()}
        )
    )
    n_short, n_invalid = indexed_df.selectExpr(
        f"count_if(size < {capacity})",
        f"count_if(size IS NULL OR size NOT BETWEEN 1 AND {capacity})",
    ).first()
    if n_invalid:
        raise DataError(f"{n_invalid} pieces have no length between 1 and {capacity}")
    n_shards = compute_shard_count(
        indexed_df, n_short, shard_pieces, _MIN_PIECES_PER_SHARD
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_sorted_groups(batches, "shard"):
            packer = SumOfSquaresPacker(capacity)
            for batch in shard_batches:
                local_ids, offsets = np.array(
                    [packer.place(size) for size in batch["size"].to_pylist()], np.int64
                ).T
                packed_batch = batch.drop_columns(["size", "shard"]).append_column(
                    "sequence_id", local_ids * n_shards + shard
                )
                yield packed_batch.append_column("offset", offsets)

    # Full-length pieces each fill a sequence and skip the shuffle. Their ids start above the range used by the shards.
    full_sequence_id = F.col("serial") + n_short * n_shards
    full_df = indexed_df.filter(F.col("size") == capacity).select(
        *renamed_df.columns,
        full_sequence_id.alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    short_df = (
        indexed_df.filter(F.col("size") < capacity)
        .withColumn("shard", F.pmod(F.xxhash64("serial"), F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", F.desc("size"), "serial")
        .drop("serial")
        .mapInArrow(pack_partition, full_df.schema)
    )
    return full_df.unionByName(short_df).toDF(*pieces_df.columns, *_PLACEMENT_COLUMNS)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences with schema ``(sequence_id, ids, doc_ids, offsets)``.

    ``doc_ids`` and ``offsets`` give the source document and start position of each piece.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
