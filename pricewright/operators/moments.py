"""Means, covariances and correlations: the sufficient statistics for a least-squares fit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.functions.columns import array_literal, lookup_by_group
from pricewright.functions.numeric import as_number
from pricewright.operators.lookup import LookupTable
from pricewright.operators.reshape import create_local_dataframe


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of columns."""

    columns: tuple[str, ...]
    n: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def with_gaps(self) -> list[str]:
        """The columns that contain missing values. Their statistics are NaN."""
        return [name for name, mean in zip(self.columns, self.means) if np.isnan(mean)]

    def select(self, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and covariance matrix of ``columns``, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        return self.means[indices], self.covariance[np.ix_(indices, indices)]


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over all rows. Raises ``DataError`` if ``df`` is empty or ``columns`` have missing values."""
    moments = compute_moments_by_group(df, columns, None).get(None)
    if moments is None:
        raise DataError("there are no rows to train on")
    if moments.with_gaps:
        raise DataError(
            f"training rows have missing values in {', '.join(moments.with_gaps)}"
        )
    return moments


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], by: str | None, weight_col: str | None = None
) -> dict[object, Moments]:
    """Compute moments per value of the low-cardinality column ``by``, with frequency weights from ``weight_col`` if set.

    Plain sums of products are much cheaper than Spark's online covariance, but lose precision when a column's mean is
    large relative to its spread. In that case, a second pass centers the data on the means from the first pass.
    """
    numeric_df = _to_positional_doubles(df, columns, by, weight_col)
    first_pass = _compute_centered_moments(numeric_df, columns, {})
    if not any(_has_precision_loss(moments).any() for moments in first_pass.values()):
        return first_pass
    centers = {
        group: np.nan_to_num(moments.means) for group, moments in first_pass.items()
    }
    recentered = {}
    for group, moments in _compute_centered_moments(
        numeric_df, columns, centers
    ).items():
        # Treat a column as constant if the rounding error of its mean still dominates its variance.
        has_variance = ~_has_precision_loss(moments)
        covariance = moments.covariance * np.outer(has_variance, has_variance)
        recentered[group] = replace(
            moments, means=moments.means + centers[group], covariance=covariance
        )
    return recentered


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n, correlation)`` for each column pair, using pairwise-complete rows.

    The Pearson coefficient is null if either column is constant on those rows. Rows are pre-aggregated by null
    pattern, so only those few partial aggregates are exploded into column pairs.
    """
    names = sorted(columns)
    numeric_df = _to_positional_doubles(df, names, None, None).drop("group", "weight")
    value_cols = numeric_df.columns
    null_pattern = F.xxhash64(*map(F.isnull, value_cols)).alias("gaps")
    stat_exprs = [
        _build_array_expr(f"{func}({{}})", value_cols).alias(f"{func}s")
        for func in ("min", "max", "avg")
    ]
    stats_df = LookupTable.of(
        numeric_df.groupBy(null_pattern).agg(F.count("*").alias("size"), *stat_exprs)
    ).rows
    # For numerical stability, center each column on its mean in the most frequent null pattern where it is non-null.
    center_exprs = (
        F.expr(f"max_by(avgs[{i}], IF(avgs[{i}] IS NULL, NULL, size))")
        for i in range(len(value_cols))
    )
    centers = stats_df.agg(*center_exprs).first()
    centered_df = numeric_df.select(
        *(
            (F.col(name) - (center or 0.0)).alias(name)
            for name, center in zip(value_cols, centers)
        )
    )
    pattern_sums_df = (
        centered_df.groupBy(null_pattern)
        .agg(*_product_sum_aggregates(value_cols))
        .join(stats_df, "gaps")
    )

    pairs = list(combinations(range(len(names)), 2))
    exploded_pairs = F.inline(
        array_literal(({"a": a, "b": b} for a, b in pairs), "struct<a: int, b: int>")
    )

    def comoment_sql(x: str, y: str) -> str:
        return f"(sum(products[{x} * {len(value_cols)} + {y}]) - sum(sums[{x}]) * sum(sums[{y}]) / sum(n))"

    both_vary = "min(mins[a]) < max(maxs[a]) AND min(mins[b]) < max(maxs[b])"
    pearson = f"try_divide({comoment_sql('a', 'b')}, sqrt({comoment_sql('a', 'a')}) * sqrt({comoment_sql('b', 'b')}))"
    correlations_df = (
        pattern_sums_df.select("*", exploded_pairs)
        .filter("sums[a] IS NOT NULL AND sums[b] IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.expr(
                f"IF({both_vary}, greatest(least({pearson}, 1), -1), NULL) AS correlation"
            ),
            F.expr("sum(n) AS n"),
        )
    )
    pairs_df = create_local_dataframe(
        df.sparkSession,
        [(a, b, names[a], names[b]) for a, b in pairs],
        "a int, b int, column_a string, column_b string",
    )
    return (
        pairs_df.join(correlations_df, ["a", "b"], "left")
        .fillna({"n": 0})
        .select("column_a", "column_b", "n", "correlation")
    )


def _to_positional_doubles(
    df: DataFrame, columns: Sequence[str], by: str | None, weight_col: str | None
) -> DataFrame:
    """Project to ``(group, weight, x0, x1, ...)`` so that input column names cannot collide with internal ones."""
    group = F.col(by) if by else F.lit(None).cast("int")
    value_exprs = (as_number(name).alias(f"x{i}") for i, name in enumerate(columns))
    return df.select(
        group.alias("group"),
        (F.col(weight_col) if weight_col else F.lit(1)).alias("weight"),
        *value_exprs,
    )


def _compute_centered_moments(
    numeric_df: DataFrame, columns: Sequence[str], centers: Mapping[object, np.ndarray]
) -> dict[object, Moments]:
    """Compute each group's moments after subtracting its center. Nulls become NaN and propagate to the column mean."""
    value_cols = numeric_df.columns[2:]
    centered_cols = {
        name: F.expr(f"coalesce({name}, double('NaN'))") for name in value_cols
    }
    for i, name in enumerate(value_cols if centers else []):
        center_by_group = {group: float(center[i]) for group, center in centers.items()}
        centered_cols[name] -= lookup_by_group(
            None if None in centers else "group", center_by_group, "double"
        )
    moments_by_group = {}
    totals_df = (
        numeric_df.withColumns(centered_cols)
        .groupBy("group")
        .agg(*_product_sum_aggregates(value_cols, "weight"))
    )
    for group, n, sums, products in totals_df.collect():
        means = np.array(sums) / n
        covariance = np.reshape(products, (len(value_cols), -1)) / n - np.outer(
            means, means
        )
        moments_by_group[group] = Moments(tuple(columns), n, means, covariance)
    return moments_by_group


def _product_sum_aggregates(
    value_cols: Sequence[str], weight_sql: str = "1"
) -> list[Column]:
    """Build aggregates for ``n``, the column ``sums``, and the sums of pairwise ``products`` as a flattened matrix."""
    # Sorting the factors gives symmetric entries the same aggregate expression, which Spark computes only once.
    sum_template = f"sum({{}} * {weight_sql})"
    products = _build_array_expr(
        sum_template,
        [" * ".join(sorted((a, b))) for a in value_cols for b in value_cols],
    )
    return [
        F.expr(f"sum({weight_sql}) AS n"),
        _build_array_expr(sum_template, value_cols).alias("sums"),
        products.alias("products"),
    ]


def _build_array_expr(template: str, items: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(template.format, items))})")


def _has_precision_loss(moments: Moments) -> np.ndarray:
    """Flag columns whose mean is so large relative to their spread that the variance lost over four digits."""
    return moments.means**2 > 1e4 * np.diag(moments.covariance)
