"""Two-feature least squares regression for any number of groups at once, solved in closed form inside Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import as_number

# The two features are aliased as a and b, and the target as y.
_COVARIANCES = ("aa", "ab", "bb", "ay", "by")
_MAX_SQUARED_CORRELATION = 0.999999


def compute_plane_moments(
    df: DataFrame, keys: Sequence[str], features: tuple[str, str], target: str
) -> DataFrame:
    """Compute one fixed-size row of moments per group, skipping rows with missing values. Supports streaming."""
    value_cols = [
        as_number(name).alias(alias)
        for name, alias in zip((*features, target), "aby", strict=True)
    ]
    aggregates = [
        "count(*) AS n",
        *(f"avg({x}) AS mean_{x}" for x in "aby"),
        *(f"{agg}({x}) AS {agg}_{x}" for x in "ab" for agg in ("min", "max")),
        *(f"covar_pop({x}, {z}) AS cov_{x}{z}" for x, z in _COVARIANCES),
    ]
    return (
        df.select(*keys, *value_cols)
        .dropna(subset=list("aby"))
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
    )


def accumulate_moments(moments_df: DataFrame, period_col: str) -> DataFrame:
    """Compute cumulative moments over each period and all earlier ones. The window processes one row per period."""
    window = f"OVER (ORDER BY {period_col})"

    def running_mean(expr: str) -> str:
        return f"(sum(n * ({expr})) {window} / sum(n) {window})"

    # Centre the means on the first period's to avoid catastrophic cancellation when subtracting their products.
    centred_df = moments_df.selectExpr(
        "*", *(f"mean_{x} - first(mean_{x}) {window} AS off_{x}" for x in "aby")
    )
    return centred_df.selectExpr(
        period_col,
        f"sum(n) {window} AS n",
        *(f"{running_mean(f'mean_{x}')} AS mean_{x}" for x in "aby"),
        *(
            f"{agg}({agg}_{x}) {window} AS {agg}_{x}"
            for x in "ab"
            for agg in ("min", "max")
        ),
        *(
            f"{running_mean(f'cov_{x}{z} + off_{x} * off_{z}')} - {running_mean(f'off_{x}')} * {running_mean(f'off_{z}')} AS cov_{x}{z}"
            for x, z in _COVARIANCES
        ),
    )


def pool_within_groups(moments_df: DataFrame) -> DataFrame:
    """Pool the within-group moments into one row, for estimating slopes shared by all groups (fixed effects)."""
    weighted_cols = [
        *(f"mean_{x}" for x in "aby"),
        *(f"cov_{pair}" for pair in _COVARIANCES),
    ]
    return moments_df.selectExpr(
        "sum(n) AS n",
        *(f"sum(n * {name}) / sum(n) AS {name}" for name in weighted_cols),
        *(
            bound
            for x in "ab"
            for bound in (f"0D AS min_{x}", f"max(max_{x} - min_{x}) AS max_{x}")
        ),
    )


def solve_planes(
    moments_df: DataFrame,
    keys: Sequence[str],
    slope_cols: tuple[str, str],
    min_rows: int = 0,
) -> DataFrame:
    """Solve each group's regression and return ``(*keys, n, intercept, *slope_cols)``.

    Coefficients are null for groups with fewer than ``min_rows`` rows or with constant or collinear features.
    """
    is_solvable = (
        f"n >= {int(min_rows)} AND min_a < max_a AND min_b < max_b "
        f"AND cov_ab * cov_ab <= {_MAX_SQUARED_CORRELATION}D * cov_aa * cov_bb"
    )
    determinant = f"IF({is_solvable}, cov_aa * cov_bb - cov_ab * cov_ab, NULL)"
    slopes_df = moments_df.selectExpr(
        "*",
        f"try_divide(cov_bb * cov_ay - cov_ab * cov_by, {determinant}) AS slope_a",
        f"try_divide(cov_aa * cov_by - cov_ab * cov_ay, {determinant}) AS slope_b",
    )
    return slopes_df.select(
        *keys,
        "n",
        F.expr("mean_y - slope_a * mean_a - slope_b * mean_b AS intercept"),
        F.col("slope_a").alias(slope_cols[0]),
        F.col("slope_b").alias(slope_cols[1]),
    )
