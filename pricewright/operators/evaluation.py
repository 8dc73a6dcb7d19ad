"""Evaluation metrics and diagnostics for DataFrames with ``actual`` and ``prediction`` columns.

The primary metric is the root mean squared logarithmic error (RMSLE), with negative prices clamped to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.functions.numeric import (
    as_number,
    clamp_nonnegative,
    log_error,
    root_mean_square,
    round_half_even,
)
from pricewright.operators.ranking import top_k_per_group
from pricewright.operators.reshape import melt_categorical


def with_log_error(predictions_df: DataFrame) -> DataFrame:
    """Add the signed ``log_error``. A missing price fails the job, since skipping it would flatter the score."""
    error = as_number(log_error("prediction", "actual"))
    return predictions_df.withColumn(
        "log_error", F.coalesce(error, F.raise_error("cannot score a missing price"))
    )


def score(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, unrounded ``rmsle``, ``bias`` (mean log error) and predicted and actual price ranges per group."""
    return (
        with_log_error(predictions_df)
        .groupBy(*by)
        .agg(
            *_error_aggregates(),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            F.avg("prediction").alias("mean_prediction"),
            F.min("actual").alias("min_actual"),
            F.max("actual").alias("max_actual"),
        )
    )


def goodness_of_fit(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean_actual``, ``mean_prediction`` and ``r2`` (null if ``actual`` is constant) per group."""
    return predictions_df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg("actual").alias("mean_actual"),
        F.avg("prediction").alias("mean_prediction"),
        F.expr(
            "IF(min(actual) < max(actual), 1 - avg(pow(prediction - actual, 2)) / var_pop(actual), NULL) AS r2"
        ),
    )


def rank_by_rmsle(scores_df: DataFrame, seniority: str) -> DataFrame:
    """Add a one-based rank, ``place``, to a DataFrame with one row per model.

    Models are ranked by RMSLE rounded to two decimals, with ties broken by ascending ``seniority``. A later and
    usually more expensive model therefore ranks higher only if it improves the rounded score.
    """
    return scores_df.withColumn(
        "place",
        F.row_number().over(Window.orderBy(round_half_even("rmsle"), seniority)),
    )


def error_by_segment(predictions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature, category, n, rmsle, bias)`` for each raw category of each column, including null."""
    errors_df = melt_categorical(with_log_error(predictions_df), columns, ["log_error"])
    return errors_df.groupBy("feature", "category").agg(*_error_aggregates())


def scatter_grid(predictions_df: DataFrame, cell_width: int) -> DataFrame:
    """Return ``(actual_from, predicted_from, n, mean_error)``, binned in 2D so any data volume can be plotted."""
    actual = clamp_nonnegative("actual")
    prediction = clamp_nonnegative("prediction")
    return predictions_df.groupBy(
        (F.floor(actual / cell_width) * cell_width).alias("actual_from"),
        (F.floor(prediction / cell_width) * cell_width).alias("predicted_from"),
    ).agg(F.count("*").alias("n"), F.avg(prediction - actual).alias("mean_error"))


def largest_errors(
    predictions_df: DataFrame, group_col: str, key: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per non-null group by absolute ``log_error``, with ``place``. ``key`` breaks ties."""
    errors_df = with_log_error(predictions_df.filter(column(group_col).isNotNull()))
    return top_k_per_group(
        errors_df, [group_col], [F.abs("log_error").desc(), column(key)], k
    )


def _error_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        root_mean_square("log_error").alias("rmsle"),
        F.avg("log_error").alias("bias"),
    ]
