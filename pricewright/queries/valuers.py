"""Queries that evaluate third-party pricing models against closing prices and value listings without an in-house model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions import numeric
from pricewright.operators import comparables, valuations
from pricewright.operators.blending import blend_quotes
from pricewright.operators.feeds import deduplicate_estimates
from pricewright.queries.warehouse import (
    STANDARD_FEATURES,
    houses,
    read_current_listings,
)
from pricewright.sources.tables import read_table
from pricewright.spec import FeatureSpec

# Each valuer's blend weight is fitted on listings that closed before this date.
BLEND_CUTOFF = date(2025, 6, 1)


def clamp_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimate as used for evaluation, with negative amounts clamped to 0 and missing values preserved."""
    estimates = deduplicate_estimates(read_table(spark, data_dir, "estimates"))
    return estimates.select(
        "estimate_id", "amount", numeric.clamp_nonnegative("amount").alias("clamped")
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and mean of each valuer's estimates after clamping negative amounts to 0."""
    return valuations.summarize_estimates(read_table(spark, data_dir, "estimates"))


def rmsle_by_valuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valuer's RMSLE over all its estimates for closed listings."""
    return valuations.score_valuers(
        *_read_tables(spark, data_dir, "estimates", "closings", "valuers")
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valuers by the RMSLE of their latest estimate before each sale."""
    return valuations.build_leaderboard(
        *_read_tables(spark, data_dir, "estimates", "closings", "valuers")
    )


def best_model_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate valuer in each neighborhood."""
    return valuations.best_valuer_by_segment(
        *_read_tables(spark, data_dir, "estimates", "closings", "listings"),
        "neighborhood",
    )


def bootstrap_rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valuer's RMSLE with a 95% bootstrap confidence interval, to show whether adjacent ranks differ."""
    return valuations.bootstrap_scores(
        *_read_tables(spark, data_dir, "estimates", "closings")
    )


def blend_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all valuers' quotes into one price per listing, correcting for bias and weighting by accuracy."""
    return blend_quotes(
        *_read_tables(spark, data_dir, "estimates", "closings"), BLEND_CUTOFF
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales closest in size within each listing's neighborhood, and their median price."""
    spec = FeatureSpec(STANDARD_FEATURES.continuous, ("neighborhood",))
    return comparables.comparable_sales(
        houses(spark, data_dir), read_current_listings(spark, data_dir), spec
    )


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
