"""Apply corrections, late-arriving sales and deletions to the sales table and its fitted statistics.

A change record is either the full new state of house ``id`` or a delete, versioned by ``changed_at`` and ``change_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import lookup_by_group
from pricewright.functions.periods import month_start
from pricewright.operators.ranking import latest_per_key
from pricewright.operators.reshape import (
    create_local_dataframe,
    melt_numeric,
    nan_to_null,
)
from pricewright.operators.scaling import compute_scaler_stats
from pricewright.storage.keyed_table import KeyedTable
from pricewright.storage.location import staged
from pricewright.storage.versions import VersionedFolder

CHANGE_ORDER = ("changed_at", "change_id")


class SalesTable:
    """Persisted table holding the current state of every house.

    Each row keeps the version of the change that wrote it, and deleted houses are retained as tombstones. Merges are
    therefore idempotent, and a stale change that arrives late can neither overwrite a house nor undo its deletion.
    """

    def __init__(self, folder: VersionedFolder) -> None:
        self._table = KeyedTable(
            folder, ["id"], lambda df: latest_per_key(df, ["id"], CHANGE_ORDER)
        )

    def create_if_absent(self, houses_df: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist. Its null versions sort before every change."""
        if not self._table.exists():
            metadata_defaults = {
                "changed_at": F.lit(None).cast("timestamp_ntz"),
                "change_id": F.lit(None).cast("long"),
                "is_delete": F.lit(False),
            }
            self._table.replace(nan_to_null(houses_df).withColumns(metadata_defaults))

    def merge(self, changes_df: DataFrame) -> None:
        """Atomically apply a batch of upserts and deletes, writing only the affected houses."""
        self._table.merge(nan_to_null(changes_df))

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(~F.col("is_delete"))
            .drop("is_delete", *CHANGE_ORDER)
        )


def compute_monthly_scaler_stats(
    houses_df: DataFrame, changes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute scaler statistics as of the end of each month that has changes.

    Returns ``(month_start, feature, n_rows, n_filled, median, mean, scale)``. Each row matches a full refit on that
    month's snapshot, but the snapshots are never materialized. Each version of a house is valid for an interval of
    months, so values are counted once per interval and only those counts are exploded into months.
    """
    dated_df = changes_df.withColumn("month_start", month_start("changed_at"))
    months = sorted(
        month for (month,) in dated_df.select("month_start").distinct().collect()
    )
    month_index = lookup_by_group(
        "month_start", {month: index for index, month in enumerate(months)}, "int"
    )
    intervals_df = _spans(
        houses_df, dated_df.withColumn("since", month_index), columns, len(months)
    )

    counts_df = (
        melt_numeric(intervals_df, columns, ["since", "until"])
        .groupBy("since", "until", "feature", "value")
        .count()
    )
    # Add a zero-weight row per month and feature so that months with no remaining houses still appear in the result.
    padding_df = create_local_dataframe(
        houses_df.sparkSession,
        [(index, name, None, 0) for index in range(len(months)) for name in columns],
        "month int, name string, value double, count long",
    )
    with staged(counts_df) as staged_df:
        monthly_df = staged_df.selectExpr(
            "explode(sequence(since, until - 1))", "feature", "value", "count"
        )
        stats_df = compute_scaler_stats(
            padding_df.union(monthly_df), ["value"], ["month", "name"], weight="count"
        )
    first_day = lookup_by_group("month", dict(enumerate(months)), "date")
    stat_cols = ("n_rows", "n_filled", "median", "mean", "scale")
    return stats_df.select(
        first_day.alias("month_start"), F.col("name").alias("feature"), *stat_cols
    )


def _spans(
    houses_df: DataFrame, changes_df: DataFrame, columns: Sequence[str], n_months: int
) -> DataFrame:
    """Return ``(*columns, since, until)`` for each version of a house, valid for the months ``[since, until)``."""
    month_end_df = latest_per_key(
        changes_df.select("id", "since", "is_delete", *CHANGE_ORDER, *columns),
        ["id", "since"],
        CHANGE_ORDER,
    )
    # After deduplication, each house has at most one row per month, however often it changed.
    next_change = F.lead("since", default=n_months).over(
        Window.partitionBy("id").orderBy("since")
    )
    updated_df = month_end_df.withColumn("until", next_change).filter(
        ~F.col("is_delete")
    )
    first_changes_df = changes_df.groupBy("id").agg(F.min("since").alias("until"))
    initial_df = (
        houses_df.select("id", *columns)
        .join(first_changes_df, "id", "left")
        .fillna({"until": n_months})
    )
    initial_df = initial_df.withColumn("since", F.lit(0)).filter("until > 0")
    return initial_df.select(*columns, "since", "until").union(
        updated_df.select(*columns, "since", "until")
    )
