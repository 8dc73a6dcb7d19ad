"""Exact quantiles and moments for any number of groups of any size, without sorting the values.

Spark's exact ``percentile`` collects every distinct value of a group in one task. This module instead counts values
in ordered histogram buckets, which each task can pre-aggregate on its own partition. Cumulative counts identify the
buckets that contain the target ranks. A bucket with a single distinct value is resolved immediately, so integers up
to 4,096 need only one scan. Unresolved buckets are refined by further scans of just their columns, each of which
narrows the search range by a factor of 65,536. The number of buckets per group is bounded regardless of row count.

Buckets are stored in the ``cells`` column as ``(below, size, low, high)``: the number of preceding values, the
number of values in the bucket, and its minimum and maximum.
"""

from __future__ import annotations

import math
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import column, array_literal
from pricewright.functions.numeric import as_number
from pricewright.operators.lookup import LookupTable

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The initial bucket is the value rounded to 12 significant bits (Veltkamp splitting), which works at any magnitude
# without knowing the range in advance. Values large enough to overflow this share one bucket per sign.
_VELTKAMP_FACTOR = f"{2.0 ** (53 - 12) + 1!r}D"
_INITIAL_BUCKET_SQL = f"IF(abs(value) < 1e290, value * {_VELTKAMP_FACTOR} - (value * {_VELTKAMP_FACTOR} - value), signum(value) * 1e291)"
_REFINED_BUCKET_SQL = "IF(value = parent.high, 65536, floor((value - parent.low) / (parent.high - parent.low) * 65536))"

_MOMENTS = ("sum(value) AS total", "var_pop(value) * count(*) AS spread")
# Spark has no weighted variance. Centering on the bucket value before squaring avoids catastrophic cancellation.
_BUCKET_OFFSET_SQL = f"(value - {_INITIAL_BUCKET_SQL})"
_WEIGHTED_MOMENTS = (
    "sum(weight * value) AS total",
    f"sum(weight * {_BUCKET_OFFSET_SQL} * {_BUCKET_OFFSET_SQL}) - try_divide(pow(sum(weight * {_BUCKET_OFFSET_SQL}), 2), sum(weight)) AS spread",
)


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = MEDIAN,
    weight: str | None = None,
) -> DataFrame:
    """Compute summary statistics per group and numeric column. Runs eagerly, so the result is cheap to reuse.

    Returns ``by``, ``feature``, ``n``, ``n_missing``, ``mean``, ``squares`` (the sum of squared deviations from the
    mean), ``min_value``, ``max_value`` and one column per entry of ``quantiles``. Quantile ``p`` is interpolated
    linearly at position ``p * (n - 1)`` of the sorted values. ``weight`` optionally names a frequency weight column.
    """
    ranks = [
        f"{round_fn}({_quantile_position_sql(p)})"
        for p in quantiles.values()
        for round_fn in ("floor", "ceil")
    ]
    search = _BucketSearch(
        df,
        columns,
        wanted=" OR ".join(
            f"({rank} >= below AND {rank} < below + size)" for rank in ranks
        ),
        too_coarse=" OR ".join(
            f"({rank} > c.below AND {rank} < c.below + c.size - 1)" for rank in ranks
        ),
        by=by,
        weight=weight,
    )
    return search.run().select(
        *(F.col(key).alias(name) for key, name in zip(search.keys, by)),
        F.get(array_literal(columns, "string"), "column_no").alias("feature"),
        *("n", "n_missing", "mean", "squares", "min_value", "max_value"),
        *(
            F.expr(_interpolate_sql(_quantile_position_sql(p))).alias(name)
            for name, p in quantiles.items()
        ),
    )


def sample_std() -> Column:
    """Return the sample standard deviation (divisor ``n - 1``) of a ``summarize`` row, or null if ``n < 2``."""
    return F.expr("IF(n > 1, sqrt(squares / (n - 1)), NULL)")


class BinSplits(NamedTuple):
    """A column's split points, with its non-missing and missing value counts."""

    cuts: list[float]
    n: int
    n_missing: int


def compute_bin_splits(
    df: DataFrame, bins: Mapping[str, int], integer_columns: Container[str] = ()
) -> dict[str, list[float]]:
    """Return ascending split points that divide each non-empty column into roughly the requested number of bins.

    Bins hold fewer rows in the tails, where values are sparse, and a very frequent value gets its own bin. A value
    equal to a split point falls in the upper bin. Unlike sketch-based splits, the result is independent of row order.
    A column in ``integer_columns`` whose range has no more values than bins gets one bin per value, however rare.
    """
    return {
        name: splits.cuts
        for name, splits in compute_bin_splits_with_counts(
            df, bins, integer_columns
        ).items()
    }


def compute_bin_splits_with_counts(
    df: DataFrame, bins: Mapping[str, int], integer_columns: Container[str] = ()
) -> dict[str, BinSplits]:
    """Like ``compute_bin_splits``, but also return the value counts computed by the same scans."""
    names = list(bins)
    n_bins_sql = (
        f"array({', '.join(str(int(bins[name])) for name in names)})[column_no]"
    )

    def bin_index_sql(rank: str) -> str:
        return f"floor({n_bins_sql} * acos(1 - 2 * ({rank}) / n) / pi())"

    search = _BucketSearch(
        df,
        names,
        f"{bin_index_sql('below')} < {bin_index_sql('below + size')}",
        f"c.size * {n_bins_sql} > n",
    )
    splits = {}
    stats_df = (
        search.run()
        .filter("n > 0")
        .select("column_no", "n", "n_missing", "min_value", "max_value", "cells")
    )
    for column_no, n, n_missing, min_value, max_value, buckets in sorted(
        stats_df.collect()
    ):
        name = names[column_no]
        if name in integer_columns and 0 < max_value - min_value < bins[name]:
            integer_splits = {
                min_value + offset + 1 for offset in range(int(max_value - min_value))
            }
            splits[name] = BinSplits(sorted(integer_splits), n, n_missing)
            continue
        upper_bounds = {math.nextafter(bucket.high, math.inf) for bucket in buckets}
        lower_bounds = {
            bucket.low for bucket in buckets if bucket.size * bins[name] > n
        }
        splits[name] = BinSplits(sorted(upper_bounds | lower_bounds), n, n_missing)
    return splits


@dataclass(frozen=True)
class _BucketSearch:
    """Iterative histogram search driven by two SQL predicates.

    Keeps the buckets that match ``wanted`` and refines each bucket ``c`` that still matches ``too_coarse``.
    """

    rows: DataFrame
    columns: Sequence[str]
    wanted: str
    too_coarse: str
    by: Sequence[str] = ()
    weight: str | None = None

    @property
    def keys(self) -> list[str]:
        """The grouping keys: aliases for ``by``, to avoid collisions with internal columns, then ``column_no``."""
        return [*(f"key_{i}" for i in range(len(self.by))), "column_no"]

    def run(self) -> DataFrame:
        """Return one row per group and column, with its moments and the matching buckets in ``cells``."""
        group_stats = LookupTable.of(self._first_scan())
        while unresolved_columns := self._open_columns(group_stats):
            group_stats = LookupTable.of(
                self._divide_open_cells(group_stats, unresolved_columns)
            )
        return group_stats.rows

    @property
    def _extent(self) -> list[Column]:
        size_sql = "sum(weight)" if self.weight else "count(*)"
        return [
            F.expr(f"{size_sql} AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        ]

    @property
    def _is_open(self) -> str:
        return f"(c.low < c.high AND ({self.too_coarse}))"

    @property
    def _wanted_cells(self) -> str:
        bucket_sql = "struct(below, size, low, high)"
        return f"collect_list(CASE WHEN low IS NULL THEN NULL WHEN {self.wanted} THEN {bucket_sql} END) AS cells"

    def _values(self, column_indices: Sequence[int]) -> DataFrame:
        """Unpivot the selected columns to ``(*keys, value)``, plus ``weight`` if configured."""
        id_cols = [column(name).alias(key) for name, key in zip(self.by, self.keys)]
        if self.weight:
            id_cols.append(column(self.weight).alias("weight"))
        values = F.posexplode(
            F.array(*(as_number(self.columns[i]) for i in column_indices))
        )
        column_no_sql = (
            f"array({', '.join(map(str, column_indices))})[position] AS column_no"
        )
        return self.rows.select(*id_cols, values.alias("position", "value")).selectExpr(
            "*", column_no_sql
        )

    def _first_scan(self) -> DataFrame:
        buckets_df = (
            self._values(range(len(self.columns)))
            .groupBy(*self.keys, F.expr(f"{_INITIAL_BUCKET_SQL} AS cell"))
            .agg(
                *self._extent,
                *map(F.expr, _WEIGHTED_MOMENTS if self.weight else _MOMENTS),
            )
        )
        window_prefix = f"PARTITION BY {', '.join(self.keys)} ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND"
        non_null_size = "IF(cell IS NULL, 0, size)"
        cumulative_df = buckets_df.selectExpr(
            "*",
            f"sum({non_null_size}) OVER ({window_prefix} CURRENT ROW) - {non_null_size} AS below",
            f"sum({non_null_size}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n",
            f"sum(total) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS group_total",
        )
        squares_sql = "IF(low = high, 0, greatest(spread, 0)) + size * pow(total / size - group_total / n, 2)"
        agg_exprs = (
            "max(n) AS n",
            "sum(size) - max(n) AS n_missing",
            "IF(min(low) = max(high), min(low), try_divide(max(group_total), max(n))) AS mean",
            f"IF(min(low) = max(high), 0, sum(IF(cell IS NULL, NULL, {squares_sql}))) AS squares",
            "min(low) AS min_value",
            "max(high) AS max_value",
            self._wanted_cells,
        )
        return cumulative_df.groupBy(*self.keys).agg(*map(F.expr, agg_exprs))

    def _open_columns(self, group_stats: LookupTable) -> list[int]:
        unresolved_df = group_stats.rows.filter(
            f"exists(cells, c -> {self._is_open})"
        ).select("column_no")
        # A local relation can be filtered and collected without a Spark job, whereas ``distinct`` would trigger one.
        return sorted(
            {
                column_no
                for (column_no,) in (
                    unresolved_df if group_stats.is_small else unresolved_df.distinct()
                ).collect()
            }
        )

    def _divide_open_cells(
        self, group_stats: LookupTable, column_indices: Sequence[int]
    ) -> DataFrame:
        keys = self.keys
        unresolved_df = group_stats.rows.selectExpr(
            *keys, "n", f"explode(filter(cells, c -> {self._is_open})) AS parent"
        )
        # Each group has only a few target buckets, so the size check on ``group_stats`` also covers these rows.
        joined_df = LookupTable(unresolved_df, group_stats.is_small).join(
            self._values(column_indices), keys, "inner"
        )
        sub_buckets_df = (
            joined_df.filter("value >= parent.low AND value <= parent.high")
            .groupBy(
                *keys,
                "n",
                F.expr("parent.below AS before_parent"),
                F.expr(f"{_REFINED_BUCKET_SQL} AS cell"),
            )
            .agg(*self._extent)
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy(*keys, "before_parent").orderBy("cell")
        )
        refined_df = (
            sub_buckets_df.withColumn(
                "below", F.col("before_parent") + cumulative_size - F.col("size")
            )
            .groupBy(*keys, "before_parent")
            .agg(F.expr(self._wanted_cells))
        )
        resolved_df = group_stats.rows.withColumn(
            "cells", F.expr(f"filter(cells, c -> NOT {self._is_open})")
        )
        agg_exprs = [
            F.max(name).alias(name)
            for name in resolved_df.columns
            if name not in (*keys, "cells")
        ]
        return (
            resolved_df.unionByName(refined_df, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*agg_exprs, F.expr("flatten(collect_list(cells)) AS cells"))
        )


def _quantile_position_sql(probability: float) -> str:
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {probability}")
    return f"({float(probability)!r}D * (n - 1))"


def _interpolate_sql(position: str) -> str:
    lower = _value_at_rank_sql(f"floor({position})")
    upper = _value_at_rank_sql(f"ceil({position})")
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def _value_at_rank_sql(rank: str) -> str:
    """Build SQL for the value at ``rank``, which is the min or max of the last bucket starting at or before it."""
    bound_sql = (
        f"CASE WHEN c.below = {rank} THEN c.low WHEN c.below < {rank} THEN c.high END"
    )
    return f"array_max(transform(cells, c -> {bound_sql}))"
