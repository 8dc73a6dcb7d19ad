"""Approximate aggregations based on fixed-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.operators.lookup import LookupTable
from pricewright.operators.quantiles import QUARTILES
from pricewright.operators.reshape import (
    create_local_dataframe,
    melt_categorical,
    melt_numeric,
)

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_DISTINCT_PRECISION = 15
# Tracking this many categories limits overcounting to about 0.02% of the total count, regardless of row order.
_TRACKED_CATEGORIES = 10_000
# KLL sketch size determines the rank error at 99% confidence: about 0.02% per column and 0.5% per group.
_COLUMN_SKETCH_SIZE = 16_384
_GROUP_SKETCH_SIZE = 512
_MERGE_FAN_IN = 512


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, n, min_value, q1, median, q3, max_value)``. Only the quartiles are approximate."""
    sketch_size = _COLUMN_SKETCH_SIZE
    sketches_df = _aggregate_per_feature(
        melt_numeric(df, columns),
        {
            "min_value": ("min(value)", "min(min_value)"),
            "max_value": ("max(value)", "max(max_value)"),
            "sketch": (
                f"kll_sketch_agg_double(value, {sketch_size})",
                f"kll_merge_agg_double(sketch, {sketch_size})",
            ),
        },
    )
    quartiles = (
        f"kll_sketch_get_quantile_double(sketch, {p}D) AS {name}"
        for name, p in QUARTILES.items()
    )
    return _add_rows_for_empty_columns(
        sketches_df.selectExpr("feature", "n", "min_value", *quartiles, "max_value"),
        columns,
        ["n"],
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, n_values, n_classes)``: the exact non-null count and the approximate distinct count."""
    # The HLL sketch ignores empty strings, so hash each value first.
    sketch_exprs = (
        f"hll_sketch_agg(xxhash64(category), {_DISTINCT_PRECISION})",
        "hll_union_agg(sketch)",
    )
    estimates = _aggregate_per_feature(
        melt_categorical(df, columns), {"sketch": sketch_exprs}
    ).selectExpr(
        "feature", "n AS n_values", "least(hll_sketch_estimate(sketch), n) AS n_classes"
    )
    return _add_rows_for_empty_columns(estimates, columns, ["n_values", "n_classes"])


def frequent_categories(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 200
) -> DataFrame:
    """Return ``(feature, category, n_estimate, n_values)`` for categories with frequency >= ``1 / inverse_support``.

    The first scan finds candidates with a top-k sketch, which never undercounts and so has no false negatives. The
    second counts the candidates and groups all other values together, so the counts are exact and rare categories
    are not shuffled.
    """
    values_df = melt_categorical(df, columns).dropna()
    sketch_size = _TRACKED_CATEGORIES
    sketch_exprs = (
        f"approx_top_k_accumulate(category, {sketch_size})",
        f"approx_top_k_combine(sketch, {sketch_size})",
    )
    top_k_sql = f"explode(approx_top_k_estimate(sketch, {2 * inverse_support}).item) AS category"
    candidates_df = _aggregate_per_feature(
        values_df, {"sketch": sketch_exprs}
    ).selectExpr("feature", top_k_sql, "true AS is_candidate")
    counts_df = (
        LookupTable.of(candidates_df)
        .join(values_df, ["feature", "category"])
        .groupBy("feature", F.expr("IF(is_candidate, category, NULL) AS category"))
        .agg(F.count("*").alias("n_estimate"))
    )
    return counts_df.selectExpr(
        "*", "sum(n_estimate) OVER (PARTITION BY feature) AS n_values"
    ).filter(
        F.col("category").isNotNull()
        & (F.col("n_estimate") * inverse_support >= F.col("n_values"))
    )


def build_price_sketches(df: DataFrame, keys: Sequence[str], price: str) -> DataFrame:
    """Return ``(*keys, n, min_price, max_price, sketch)``, a mergeable summary of each group's integer prices."""
    return (
        df.filter(column(price).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.min(column(price)).alias("min_price"),
            F.max(column(price)).alias("max_price"),
            F.kll_sketch_agg_bigint(column(price), _GROUP_SKETCH_SIZE).alias("sketch"),
        )
    )


def roll_up_price_sketches(
    sketches_df: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Merge sketches into ``(grain, *keys, n, min_price, max_price, median_price)`` without rescanning the source.

    ``grains`` maps each rollup level to its grouping keys; all other keys are null at that level.
    """
    keys = dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    grouping_cols = [
        F.when(
            F.col("grain").isin([name for name in grains if key in grains[name]]),
            F.col(key),
        ).alias(key)
        for key in keys
    ]
    median = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch", _GROUP_SKETCH_SIZE), F.lit(0.5)
    )
    return (
        sketches_df.withColumn("grain", F.explode(F.lit(list(grains))))
        .groupBy("grain", *grouping_cols)
        .agg(
            F.sum("n").alias("n"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            median.cast("double").alias("median_price"),
        )
    )


def _aggregate_per_feature(
    values_df: DataFrame, aggregates: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate non-null values to ``(feature, n, *aggregates)``. Each aggregate is a (partial, merge) SQL pair.

    Merging runs in two stages, so no single task receives a sketch from every partition of a very large scan.
    """
    agg_exprs = {"n": ("count(*)", "sum(n)"), **aggregates}
    return (
        values_df.dropna()
        .withColumn("share", F.expr(f"spark_partition_id() DIV {_MERGE_FAN_IN}"))
        .groupBy("feature", "share")
        .agg(
            *(
                F.expr(partial_sql).alias(name)
                for name, (partial_sql, _) in agg_exprs.items()
            )
        )
        .groupBy("feature")
        .agg(
            *(
                F.expr(merge_sql).alias(name)
                for name, (_, merge_sql) in agg_exprs.items()
            )
        )
    )


def _add_rows_for_empty_columns(
    estimates: DataFrame, columns: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Add a row for each column that has no values, with ``count_cols`` set to 0."""
    features_df = create_local_dataframe(
        estimates.sparkSession, [(name,) for name in columns], "feature string"
    )
    return (
        features_df.join(estimates, "feature", "left")
        .fillna(0, count_cols)
        .withColumnRenamed("feature", "column_name")
    )
