"""Equal-width histograms, using one scan for the ranges and one for the counts regardless of the column count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.binning import DEFAULT_BINS, EqualWidthBins
from pricewright.functions.numeric import as_number
from pricewright.operators.reshape import create_local_dataframe


def fit_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int = DEFAULT_BINS
) -> dict[str, EqualWidthBins]:
    """Fit equal-width bins to the range of each column, skipping all-null columns."""
    ranges = df.agg(
        *(F.array(F.min(value), F.max(value)) for value in map(as_number, columns))
    ).first()
    return {
        name: EqualWidthBins.spanning(min_value, max_value, n_bins)
        for name, (min_value, max_value) in zip(columns, ranges)
        if min_value is not None
    }


def histogram(
    df: DataFrame, columns: Sequence[str], n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return ``(column_name, bin_no, lo, hi, n)`` for every bin, including empty ones. Skips all-null columns."""
    return count_in_bins(df, fit_bins(df, columns, n_bins))


def log_histogram(
    df: DataFrame, col_name: str, n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return ``(bin_no, lo, hi, n, n_rejected)`` over ``ln(1 + value)``. Negative values are counted as rejected."""
    log_df = df.select(
        log1p_or_null(col_name).alias("log"),
        (as_number(col_name) < 0).alias("rejected"),
    )
    min_value, max_value, n_rejected = log_df.agg(
        F.min("log"), F.max("log"), F.count_if("rejected")
    ).first()
    bins = (
        {}
        if min_value is None
        else {"log": EqualWidthBins.spanning(min_value, max_value, n_bins)}
    )
    return (
        count_in_bins(log_df, bins)
        .drop("column_name")
        .withColumn("n_rejected", F.lit(n_rejected).cast("long"))
    )


def log1p_or_null(col_name: str) -> Column:
    """Return ``ln(1 + value)``, or null for negative values so that charts omit them rather than plot them at 0."""
    value = as_number(col_name)
    return F.when(value >= 0, F.log1p(value))


def count_in_bins(df: DataFrame, bins: Mapping[str, EqualWidthBins]) -> DataFrame:
    """Like ``histogram``, but with precomputed bins."""
    all_bins_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, bin_no, *bounds)
            for name in bins
            for bin_no, bounds in enumerate(pairwise(bins[name].edges))
        ],
        "column_name string, bin_no int, lo double, hi double",
    )
    if not bins:
        return all_bins_df.withColumn("n", F.lit(0).cast("long"))
    bin_exprs = [bins[name].index(as_number(name)).alias(name) for name in bins]
    counts_df = (
        df.unpivot([], bin_exprs, "column_name", "bin_no")
        .groupBy("column_name", "bin_no")
        .count()
    )
    return all_bins_df.join(counts_df, ["column_name", "bin_no"], "left").select(
        *all_bins_df.columns, F.coalesce("count", F.lit(0)).alias("n")
    )
