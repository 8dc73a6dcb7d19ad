"""Jobs that publish preprocessed features and train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.operators.preparation import Preparation, drop_missing_target
from pricewright.operators.split import SEED, TEST_FRACTION, mark_test_rows
from pricewright.session import run_in_parallel
from pricewright.spec import FeatureSpec
from pricewright.storage.versions import VersionedFolder


def publish_feature_table(
    df: DataFrame, spec: FeatureSpec, output: VersionedFolder
) -> DataFrame:
    """Publish ``features`` (the key, preprocessed columns and target of every row) and the fitted ``preparation``."""
    preparation = Preparation.fit(df, spec)
    features_df = preparation.transform(df).select(
        *map(column, (spec.key, *spec.prepared, spec.target))
    )
    with output.publish() as version:
        published_df, _ = run_in_parallel(
            df.sparkSession,
            [
                lambda: (version / "features").write_table(features_df),
                lambda: preparation.save(version / "preparation"),
            ],
        )
    return published_df


def publish_train_test_split(
    df: DataFrame,
    spec: FeatureSpec,
    output: VersionedFolder,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Publish the priced rows in one pass as ``sets/is_test=false``, for training, and ``sets/is_test=true``."""
    split_df = mark_test_rows(
        drop_missing_target(df, spec.target), spec.key, test_fraction, seed
    )
    with output.publish() as version:
        return (version / "sets").write_table(split_df, partition_by=["is_test"])


def preprocess_with_subset_stats(
    df: DataFrame, spec: FeatureSpec, fit_condition: Column
) -> DataFrame:
    """Preprocess all rows with statistics fitted only on rows matching ``fit_condition``, to avoid data leakage."""
    flagged_df = df.withColumn("in_fit", F.coalesce(fit_condition, F.lit(False)))
    return Preparation.fit(df.filter(fit_condition), spec).transform(flagged_df)
