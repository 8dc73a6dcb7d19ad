"""Sort-based exact deduplication.

The normalised texts are range-partitioned, an external sort makes equal texts adjacent, and each text is compared in
full with its neighbour. Equality is never decided by a hash alone.

The partition key has a bounded width, so Spark's range sample stays small regardless of text length: a text prefix,
then a checksum that separates texts sharing that prefix, then the id. The id lets a large duplicate group span many
partitions. Runs at the boundaries of sorted batches are merged afterwards, again by comparing their full content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.corpus import (
    DOCUMENT_KEY,
    ascii_lower,
    select_texts_with_hash,
    filter_kept_documents,
)
from pricewright.operators.lookup import LookupTable, salted_join
from pricewright.storage.location import materialize

_SPLITTER_BYTES = 64
_RUNS = "doc_id long, text_hash long, place long, run long, keep_id long, run_size long, edge_content binary"


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep_id, group_size, kept)`` for every row.

    Rows with equal text after ``normalise`` form a duplicate group. Exactly one row per group is marked ``kept``: the
    one with the smallest or largest id, which is reported as ``keep_id``. Null and empty texts form a single group.
    Identical rows each count towards ``group_size`` but are kept at most once. A row with a null id is kept only if
    all ids in its group are null. Long texts are compared in full, other columns are ignored, and empty input
    produces empty output.
    """
    id_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep](
        "doc_id"
    )
    content_df = select_texts_with_hash(docs, id_col, text_col).select(
        *DOCUMENT_KEY,
        normalise(F.col("text")).cast("binary").alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = (
        content_df.withColumns(
            {
                "opening": F.substring("content", 1, _SPLITTER_BYTES),
                "checksum": _checksum("content"),
            }
        )
        .repartitionByRange("opening", "checksum", id_order, "text_hash", "origin")
        .sortWithinPartitions("opening", "checksum", "content", id_order, "text_hash")
        .select(
            *DOCUMENT_KEY,
            "checksum",
            "content",
            F.monotonically_increasing_id().alias("place"),
        )
    )
    runs_df = materialize(sorted_df.mapInArrow(_find_duplicate_runs, _RUNS))
    return (
        LookupTable.measured(materialize(_merge_cross_batch_runs(runs_df)))
        .join(runs_df.drop("edge_content"), ["run"])
        .select(
            *DOCUMENT_KEY,
            F.coalesce("joined_keep_id", "keep_id").alias("keep_id"),
            F.coalesce("joined_size", "run_size").alias("group_size"),
            (F.col("place") == F.coalesce("first_run", "run")).alias("kept"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    decisions_df = find_exact_duplicates(
        docs, keep=keep, normalise=normalise, id_col=id_col, text_col=text_col
    )
    return filter_kept_documents(docs, decisions_df, id_col, text_col)


def _checksum(content_col: str) -> Column:
    return F.xxhash64(content_col)


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each sorted batch into runs of equal content. A run's id is the ``place`` value of its first row."""
    for batch in batches:
        content = batch["content"]
        checksum = batch["checksum"].to_numpy()
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_starts = np.flatnonzero(is_run_start)
        run_sizes = np.diff(run_starts, append=batch.num_rows)
        first_row_indices = np.repeat(run_starts, run_sizes)
        is_boundary_run_start = is_run_start & (
            (checksum == checksum[0]) | (checksum == checksum[-1])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "place": batch["place"],
                "run": batch["place"].take(first_row_indices),
                "keep_id": batch["doc_id"].take(first_row_indices),
                "run_size": np.repeat(run_sizes, run_sizes),
                "edge_content": content.take(
                    pa.array(first_row_indices, mask=~is_boundary_run_start)
                ),
            }
        )


def _merge_cross_batch_runs(runs_df: DataFrame) -> DataFrame:
    """Return group-level aggregates for each run whose group spans batches. Each batch contributes about two rows."""
    boundary_df = runs_df.filter(F.col("edge_content").isNotNull())
    groups_df = boundary_df.groupBy("edge_content").agg(
        F.count("*").alias("n_runs"),
        F.min("run").alias("first_run"),
        F.min_by("keep_id", "run").alias("joined_keep_id"),
        F.sum("run_size").alias("joined_size"),
    )
    joined_df = salted_join(
        boundary_df.select("edge_content", "run"),
        groups_df.filter("n_runs > 1"),
        ["edge_content"],
        "inner",
    )
    return joined_df.drop("edge_content", "n_runs")
