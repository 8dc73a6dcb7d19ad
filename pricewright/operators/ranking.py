"""Latest-record deduplication, top-k and row numbering that never shuffle a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.operators.lookup import LookupTable
from pricewright.storage.location import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, using partial aggregation before the shuffle."""
    payload = F.struct(*(column(name) for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, F.struct(*order_by)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the row number limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_sorted_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's 0-based position within its group, in ascending ``order_by`` order.

    Uses a range-partitioned sort, which can distribute a single group across many tasks.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    return add_positions_from_runs(
        sorted_df, keys, ["_range"], "_serial", output_col
    ).drop("_range", "_serial")


def add_positions_from_runs(
    df: DataFrame,
    keys: Sequence[str],
    run_cols: Sequence[str],
    row_id_col: str,
    output_col: str,
) -> DataFrame:
    """Convert row IDs that are consecutive only within a run into 0-based positions within each group.

    A run is one task's partition, such as a file split or a sort range, and ``run_cols`` defines the order of the
    runs. The window processes only one row per run. ``df`` must be materialized so that its row IDs are stable.
    """
    runs_df = df.groupBy(*keys, *run_cols).agg(
        F.count("*").alias("_size"), F.min(row_id_col).alias("_first")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(*run_cols)
    ) - F.col("_size")
    offsets = LookupTable.of(
        runs_df.select(
            *keys, *run_cols, (preceding_count - F.col("_first")).alias("_shift")
        )
    )
    return (
        offsets.join(df, [*keys, *run_cols])
        .withColumn(output_col, F.col(row_id_col) + F.col("_shift"))
        .drop("_shift")
    )
