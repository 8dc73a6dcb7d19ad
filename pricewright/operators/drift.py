"""Feature drift between new events and the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.binning import EqualWidthBins
from pricewright.functions.numeric import as_number
from pricewright.operators.histograms import fit_bins
from pricewright.operators.lookup import LookupTable
from pricewright.operators.reshape import melt_categorical
from pricewright.session import run_in_parallel
from pricewright.spec import FeatureSpec
from pricewright.storage.location import materialize

# Used for features that are all null in training. Any bins work, since every new value lands in an unseen bucket.
_FALLBACK_BINS = EqualWidthBins(0.0, 1.0)


def drift_by_period(
    training_df: DataFrame, events_df: DataFrame, spec: FeatureSpec, period_col: str
) -> DataFrame:
    """Return ``(period_col, feature, n_events, distance, missing_share)`` for each period and feature.

    Continuous features use the training histogram's bins. Each category is its own bucket, as are missing values.
    ``distance`` is the total variation distance between the two distributions: 0 if identical, 1 if disjoint.
    It equals the sum of the events' excess shares, so buckets without events need not be generated for each period.
    """
    bins, n_training = run_in_parallel(
        training_df.sparkSession,
        [lambda: fit_bins(training_df, spec.continuous), training_df.count],
    )
    bin_exprs = {
        name: bins.get(name, _FALLBACK_BINS).index(as_number(name))
        for name in spec.continuous
    }

    def count_by_bucket(df: DataFrame, by: list[str], count_col: str) -> DataFrame:
        counts_df = (
            melt_categorical(df.withColumns(bin_exprs), spec.raw, by)
            .groupBy(*by, "feature", "category")
            .count()
        )
        # Wrap the category in a struct to make the join key null-safe.
        return counts_df.select(
            *by,
            "feature",
            F.struct("category").alias("bucket"),
            F.col("count").alias(count_col),
        )

    event_counts_df = materialize(count_by_bucket(events_df, [period_col], "n_new"))
    first_feature_df = event_counts_df.filter(F.col("feature") == spec.raw[0])
    period_totals = LookupTable.of(
        first_feature_df.groupBy(period_col).agg(F.sum("n_new").alias("n_events"))
    )
    joined_df = event_counts_df.join(
        count_by_bucket(training_df, [], "n_known"), ["feature", "bucket"], "left"
    )
    share = F.col("n_new") / F.col("n_events")
    excess = share - F.try_divide(F.coalesce("n_known", F.lit(0)), F.lit(n_training))
    distance = (
        F.least(F.sum(F.greatest(excess, F.lit(0.0))), F.lit(1.0))
        if n_training
        else F.lit(None).cast("double")
    )
    return (
        period_totals.join(joined_df, [period_col])
        .groupBy(period_col, "feature", "n_events")
        .agg(
            distance.alias("distance"),
            F.sum(
                F.when(F.col("bucket.category").isNull(), share).otherwise(0.0)
            ).alias("missing_share"),
        )
    )
