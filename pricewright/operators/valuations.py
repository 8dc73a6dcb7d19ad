"""Evaluation of external pricing models (*valuers*) by comparing their estimates with closing prices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import (
    clamp_nonnegative,
    log_error,
    log_price,
    root_mean_square,
    round_half_even,
)
from pricewright.operators import feeds
from pricewright.operators.evaluation import rank_by_rmsle
from pricewright.operators.lookup import salted_join
from pricewright.operators.ranking import latest_per_key
from pricewright.operators.split import SEED, ticket


def summarize_estimates(estimates_df: DataFrame) -> DataFrame:
    """Count each valuer's non-null, null and negative amounts, and compute min, max and mean after clamping at 0."""
    amount = F.col("amount")
    clamped = clamp_nonnegative(amount)
    return (
        feeds.deduplicate_estimates(estimates_df)
        .groupBy("valuer_id")
        .agg(
            F.count(amount).alias("n"),
            F.count_if(amount.isNull()).alias("n_missing"),
            F.count_if(amount < 0).alias("n_clamped"),
            F.min(clamped).alias("min_prediction"),
            F.max(clamped).alias("max_prediction"),
            F.avg(clamped).alias("mean_prediction"),
        )
    )


def score_valuers(
    estimates_df: DataFrame, closings_df: DataFrame, valuers_df: DataFrame
) -> DataFrame:
    """Return ``(valuer_id, n_pairs, n_skipped, rmsle_exact, rmsle)`` over all estimates for closed listings.

    Every valuer in ``valuers_df`` gets a row. Pairs missing either price are counted as skipped and not scored.
    """
    errors_df = _aggregate_errors_per_listing(
        feeds.deduplicate_estimates(estimates_df),
        feeds.deduplicate_closings(closings_df),
    )
    totals_df = errors_df.groupBy("valuer_id").agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.sum("n_skipped").alias("n_skipped"),
        _pooled_rmsle().alias("rmsle_exact"),
    )
    return (
        valuers_df.select("valuer_id")
        .join(totals_df, "valuer_id", "left")
        .fillna({"n_pairs": 0, "n_skipped": 0})
        .withColumn("rmsle", round_half_even("rmsle_exact"))
    )


def build_leaderboard(
    estimates_df: DataFrame, closings_df: DataFrame, valuers_df: DataFrame
) -> DataFrame:
    """Return ``(valuer_id, valuer_name, n_pairs, rmsle, place)``, scoring each valuer's latest pre-sale estimates."""
    # The latest eligible estimate depends on the closing time, so estimates cannot be aggregated before this join.
    # Keeping only the latest also removes duplicates, which avoids a separate deduplication shuffle.
    non_null_df = estimates_df.dropna(subset=["listing_id", "amount"])
    pairs_df = salted_join(
        non_null_df, feeds.get_priced_closings(closings_df), ["listing_id"], "inner"
    )
    pre_closing_df = pairs_df.where(F.col("estimated_at") < F.col("closed_at")).select(
        "listing_id",
        "valuer_id",
        "estimated_at",
        "estimate_id",
        log_error("amount", "saleprice").alias("error"),
    )
    scores_df = (
        latest_per_key(
            pre_closing_df, ["listing_id", "valuer_id"], ["estimated_at", "estimate_id"]
        )
        .groupBy("valuer_id")
        .agg(
            F.count("*").alias("n_pairs"),
            round_half_even(root_mean_square("error")).alias("rmsle"),
        )
    )
    return rank_by_rmsle(valuers_df.join(scores_df, "valuer_id"), seniority="valuer_id")


def best_valuer_by_segment(
    estimates_df: DataFrame,
    closings_df: DataFrame,
    listings_df: DataFrame,
    segment: str,
) -> DataFrame:
    """Return ``(segment, valuer_id, rmsle, n_pairs, n_valuers)`` for the most accurate valuer in each segment.

    ``segment`` names a listing column, read from each listing's latest event. Valuers are ranked by rounded RMSLE,
    with ties broken by the lowest ID.
    """
    segments_df = feeds.current_listings(listings_df, [segment]).where(
        F.col(segment).isNotNull()
    )
    scores_df = (
        _aggregate_errors_per_listing(
            feeds.get_valid_estimates(estimates_df),
            feeds.get_priced_closings(closings_df),
        )
        .join(segments_df, "listing_id")
        .groupBy(segment, "valuer_id")
        .agg(
            round_half_even(_pooled_rmsle()).alias("rmsle"),
            F.sum("n_pairs").alias("n_pairs"),
        )
    )
    best_valuer = F.min_by(
        F.struct("valuer_id", "rmsle", "n_pairs"), F.struct("rmsle", "valuer_id")
    )
    best_valuers_df = scores_df.groupBy(segment).agg(
        best_valuer.alias("winner"), F.count("*").alias("n_valuers")
    )
    return best_valuers_df.select(segment, "winner.*", "n_valuers")


def bootstrap_scores(
    estimates_df: DataFrame,
    closings_df: DataFrame,
    n_resamples: int = 2000,
    blocks: int = 8192,
    seed: int = SEED,
) -> DataFrame:
    """Return ``(valuer_id, n_pairs, rmsle, rmsle_low, rmsle_high)``: RMSLE with a 95% bootstrap confidence interval.

    Each pair is hashed into one of ``blocks`` blocks, and the block totals are resampled (Chamandy et al.,
    "Estimating Uncertainty for Massive Data Streams", 2012). The score has the same sampling variance as when
    resampling individual pairs, but the data is read once and each valuer's group has at most ``blocks`` rows.
    """

    def compute_confidence_interval(totals_pdf: pd.DataFrame) -> pd.DataFrame:
        totals_pdf = totals_pdf.sort_values("block")
        counts = totals_pdf["n_pairs"].to_numpy()
        squared_errors = totals_pdf["squared_error"].to_numpy()
        rng = np.random.default_rng(seed)
        resamples = (
            rng.integers(len(totals_pdf), size=len(totals_pdf))
            for _ in range(n_resamples)
        )
        low, high = np.quantile(
            [
                np.sqrt(squared_errors[idx].sum() / counts[idx].sum())
                for idx in resamples
            ],
            [0.025, 0.975],
        )
        rmsle = np.sqrt(squared_errors.sum() / counts.sum())
        return (
            totals_pdf[["valuer_id"]]
            .head(1)
            .assign(n_pairs=counts.sum(), rmsle=rmsle, rmsle_low=low, rmsle_high=high)
        )

    bucketed_df = feeds.get_valid_estimates(estimates_df).withColumn(
        "block", F.pmod(ticket("estimate_id", seed), F.lit(blocks))
    )
    return (
        _aggregate_errors_per_listing(
            bucketed_df, feeds.get_priced_closings(closings_df), by=["block"]
        )
        .groupBy("valuer_id", "block")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.sum("squared_error").alias("squared_error"),
        )
        .repartition(
            estimates_df.sparkSession.sparkContext.defaultParallelism, "valuer_id"
        )
        .groupBy("valuer_id")
        .applyInPandas(
            compute_confidence_interval,
            "valuer_id long, n_pairs long, rmsle double, rmsle_low double, rmsle_high double",
        )
    )


def mean_squared_log_error(mean_col: str, variance_col: str, price_col: str) -> Column:
    """Compute the mean squared log error against one price from the mean and variance of the log estimates."""
    return F.col(variance_col) + F.pow(F.col(mean_col) - log_price(price_col), 2)


def _pooled_rmsle() -> Column:
    """Return an aggregate expression for RMSLE over pre-aggregated ``squared_error`` and ``n_pairs`` totals."""
    return F.sqrt(F.try_divide(F.sum("squared_error"), F.sum("n_pairs")))


def _aggregate_errors_per_listing(
    estimates_df: DataFrame, closings_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(listing_id, valuer_id, *by, n_pairs, n_skipped, squared_error)`` for closed listings.

    Estimates are pre-aggregated to moments, so a hot key, such as a listing with a third of all estimates, does not
    skew the join.
    """
    keys = ["listing_id", "valuer_id", *by]
    moments_df = (
        estimates_df.where(F.col("listing_id").isNotNull())
        .withColumn("log_amount", log_price("amount"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_estimates"),
            F.count("log_amount").alias("n_amounts"),
            F.avg("log_amount").alias("mean"),
            F.var_pop("log_amount").alias("variance"),
        )
    )
    n_pairs = F.when(F.col("saleprice").isNotNull(), F.col("n_amounts")).otherwise(0)
    return moments_df.join(closings_df, "listing_id").select(
        *keys,
        n_pairs.alias("n_pairs"),
        (F.col("n_estimates") - n_pairs).alias("n_skipped"),
        (n_pairs * mean_squared_log_error("mean", "variance", "saleprice")).alias(
            "squared_error"
        ),
    )
