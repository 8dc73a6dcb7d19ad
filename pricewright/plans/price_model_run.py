"""End-to-end pipeline from candidate CSV files to a published results folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.models import STANDARD_REGRESSORS, PriceModels, Regressor, TreeEnsemble
from pricewright.models.explain import top_importances
from pricewright.operators.preparation import drop_missing_target
from pricewright.operators.selection import select_features
from pricewright.plans.holdout import Holdout
from pricewright.plans.profile_report import write_profile
from pricewright.plans.training import write_evaluation
from pricewright.session import run_in_parallel
from pricewright.sources.csv_files import (
    FILE_ORDER,
    ROW_NUMBER,
    load_first_valid_csv,
    with_row_numbers,
)
from pricewright.spec import DatasetRules, FeatureSpec
from pricewright.storage.location import Location
from pricewright.storage.versions import VersionedFolder


class RunResult(NamedTuple):
    """Result of a pipeline run.

    ``path`` is the input file that was loaded, and ``summary`` has ``(model, n_train, n_test, n_unpriced, rmsle, place,
    top_feature)``. ``fitted`` holds all models and the fitted preprocessing state. ``headers`` maps each column of the
    stored table to its CSV header name, excluding duplicates, and ``outputs`` is the published results folder.
    """

    path: str
    summary: DataFrame
    fitted: PriceModels
    headers: Mapping[str, str]
    outputs: Location

    @property
    def features(self) -> FeatureSpec:
        return self.fitted.preparation.spec

    @property
    def head(self) -> DataFrame:
        """The first five rows of the file."""
        return (self.outputs / "profile" / "head").read_table()

    @property
    def prediction_ranges(self) -> DataFrame:
        """Test set metrics per model: ``(model, rmsle, min_prediction, max_prediction, mean_prediction)``."""
        comparison_df = (
            (self.outputs / "comparison").read_table().orderBy("model_order")
        )
        return comparison_df.select(
            "model", "rmsle", "min_prediction", "max_prediction", "mean_prediction"
        )


def run_price_models(
    spark: SparkSession,
    paths: Sequence[str],
    results_dir: str,
    rules: DatasetRules = DatasetRules(),
    regressors: Mapping[str, Regressor] = STANDARD_REGRESSORS,
    multi_line: bool | None = None,
    keep_winner: bool = False,
) -> RunResult:
    """Load the first valid file, profile it, select and preprocess features, split, train, and rank the models.

    Publishes one version of ``results_dir`` containing ``candidates.json``, the typed ``table``, the ``profile``
    folder, the test ``predictions``, the ``comparison``, ``importances`` if the best model is a tree ensemble, and
    ``models`` if ``keep_winner`` is set. Raises ``DataError`` if no file is valid, the target is not numeric or there
    are too few features.
    """
    typed_csv, attempts = load_first_valid_csv(spark, paths, rules, multi_line)
    if typed_csv is None:
        raise DataError(
            "no valid training file: "
            + "; ".join(f"{attempt.path}: {attempt.outcome}" for attempt in attempts)
        )
    spec = select_features(
        typed_csv.rows.drop(*FILE_ORDER, *typed_csv.file.repeats), rules, key=ROW_NUMBER
    )

    with VersionedFolder(spark, results_dir).publish() as version:
        (version / "candidates.json").write_json(
            [attempt._asdict() for attempt in attempts]
        )
        table_df = (version / "table").write_table(typed_csv.rows)
        (price_models, comparison_df), n_labeled, _ = run_in_parallel(
            spark,
            [
                lambda: _write_model_results(
                    with_row_numbers(table_df), spec, regressors, version, keep_winner
                ),
                drop_missing_target(table_df, spec.target).count,
                lambda: write_profile(table_df, spec, version / "profile", FILE_ORDER),
            ],
        )
    summary_df = comparison_df.select(
        "model",
        (n_labeled - F.col("n_test")).alias("n_train"),
        "n_test",
        F.lit(typed_csv.n_rows - n_labeled).cast("long").alias("n_unpriced"),
        "rmsle",
        "place",
        "top_feature",
    )
    path = next(attempt.path for attempt in attempts if attempt.outcome == "loaded")
    duplicate_cols = typed_csv.file.repeats
    headers = {
        name: header
        for name, header in zip(typed_csv.file.names, typed_csv.file.header)
        if name not in duplicate_cols
    }
    return RunResult(path, summary_df, price_models, headers, version)


def _write_model_results(
    df: DataFrame,
    spec: FeatureSpec,
    regressors: Mapping[str, Regressor],
    output_dir: Location,
    keep_winner: bool,
) -> tuple[PriceModels, DataFrame]:
    """Train and evaluate the models, write the results, and return the models and their comparison.

    ``top_feature`` is set only on the best model's row, and only if that model is a tree ensemble.
    """
    holdout = Holdout.at_random(df, spec)
    price_models = holdout.fit(regressors)
    comparison_df = write_evaluation(holdout, price_models, output_dir)
    is_best = F.col("place") == 1
    best_model_name = comparison_df.filter(is_best).first().model
    if keep_winner:
        price_models.only(best_model_name).save(output_dir / "models")
    best_model = price_models.models[best_model_name]
    top_feature = None
    if isinstance(best_model, TreeEnsemble):
        importances_df = top_importances(df.sparkSession, best_model.importances())
        (output_dir / "importances").write_table(importances_df.coalesce(1))
        top_feature = importances_df.filter("place = 1").first().feature
    return price_models, comparison_df.withColumn(
        "top_feature", F.when(is_best, F.lit(top_feature).cast("string"))
    )
