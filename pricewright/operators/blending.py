"""Blend quotes from external pricing models into a single price per listing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import as_number, clamp_nonnegative
from pricewright.operators.feeds import deduplicate_closings
from pricewright.operators.lookup import LookupTable, salted_join
from pricewright.operators.ranking import latest_per_key
from pricewright.storage.location import materialize

# Valuers with a lower error variance have too few quotes to calibrate and would dominate the weighted mean.
_MIN_VARIANCE = 1e-9


def blend_quotes(
    estimates: DataFrame, closings: DataFrame, train_cutoff: date
) -> DataFrame:
    """Return ``(listing_id, n_valuers, blended_price, in_fit, saleprice)`` per listing quoted by a calibrated valuer.

    A quote is a valuer's latest positive estimate before the listing closed. Listings that closed at a positive price
    before ``train_cutoff`` are flagged ``in_fit`` and used to estimate each valuer's bias and variance on the log
    scale. The blend is the inverse-variance weighted mean of the bias-corrected quotes.
    """
    valid_estimates = estimates.filter(
        F.col("listing_id").isNotNull() & (as_number("amount") > 0)
    )
    in_fit = (F.col("closed_at").cast("date") < train_cutoff) & (F.col("saleprice") > 0)
    pre_close_estimates = (
        salted_join(valid_estimates, deduplicate_closings(closings), ["listing_id"])
        .filter("closed_at IS NULL OR estimated_at < closed_at")
        .withColumns(
            {"quote": F.log1p("amount"), "in_fit": F.coalesce(in_fit, F.lit(False))}
        )
    )
    latest_estimates = latest_per_key(
        pre_close_estimates,
        ["listing_id", "valuer_id"],
        ["estimated_at", "estimate_id"],
    )
    quotes = materialize(
        latest_estimates.select(
            "listing_id", "valuer_id", "quote", "in_fit", "saleprice"
        )
    )

    error = F.col("quote") - F.log1p("saleprice")
    agg_exprs = F.avg(error).alias("bias"), F.var_pop(error).alias("variance")
    valuer_stats = quotes.filter("in_fit").groupBy("valuer_id").agg(*agg_exprs)
    blended_log_price = F.expr("sum((quote - bias) / variance) / sum(1 / variance)")
    return (
        LookupTable.of(valuer_stats.filter(F.col("variance") >= _MIN_VARIANCE))
        .join(quotes, ["valuer_id"], "inner")
        .groupBy("listing_id", "in_fit", "saleprice")
        .agg(
            F.count("*").alias("n_valuers"),
            clamp_nonnegative(F.expm1(blended_log_price)).alias("blended_price"),
        )
        .select("listing_id", "n_valuers", "blended_price", "in_fit", "saleprice")
    )
