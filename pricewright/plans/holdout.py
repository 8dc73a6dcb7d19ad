"""Train/test split of preprocessed, labeled rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.models import STANDARD_REGRESSORS, PriceModels, Regressor
from pricewright.operators.evaluation import rank_by_rmsle, score
from pricewright.operators.preparation import Preparation, drop_missing_target
from pricewright.operators.reshape import create_local_dataframe
from pricewright.operators.split import SEED, TEST_FRACTION, mark_test_rows
from pricewright.session import run_in_parallel
from pricewright.spec import FeatureSpec


@dataclass(frozen=True)
class Holdout:
    """A train/test split whose ``rows`` contain the target, the raw and preprocessed features, and ``is_test``.

    Preprocessing is fitted before the split on all input rows, labeled or not, and never uses the target. To also
    exclude the features of test rows from that fit, see ``pricewright.plans.resampling``.
    """

    preparation: Preparation
    rows: DataFrame

    @classmethod
    def at_random(
        cls,
        df: DataFrame,
        spec: FeatureSpec,
        test_fraction: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> Holdout:
        """Hold out exactly ``ceil(test_fraction * n)`` of the labeled rows, sampled by key."""
        preparation, split_df = run_in_parallel(
            df.sparkSession,
            [
                lambda: Preparation.fit(df, spec),
                lambda: mark_test_rows(
                    drop_missing_target(df, spec.target), spec.key, test_fraction, seed
                ),
            ],
        )
        return cls(preparation, preparation.transform(split_df))

    @classmethod
    def by_date(
        cls, df: DataFrame, spec: FeatureSpec, date_col: str, cutoff_date: date
    ) -> Holdout:
        """Train on sales before ``cutoff_date`` and test on the rest. Sales with a null date are in neither set."""
        preparation = Preparation.fit(df, spec)
        dated_df = drop_missing_target(df, spec.target).filter(
            column(date_col).isNotNull()
        )
        return cls(
            preparation,
            preparation.transform(
                dated_df.withColumn("is_test", column(date_col) >= cutoff_date)
            ),
        )

    @property
    def spec(self) -> FeatureSpec:
        return self.preparation.spec

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("is_test"))

    def fit(
        self, regressors: Mapping[str, Regressor] = STANDARD_REGRESSORS
    ) -> PriceModels:
        """Fit every regressor on the training set."""
        return PriceModels.train(self.preparation, self.train, regressors)

    def compare(self, price_models: PriceModels) -> DataFrame:
        """Eagerly evaluate and rank the models on the test set.

        Returns one unrounded ``(model, model_order, n_train, n_test, rmsle, mean_prediction, place)`` row per model.
        The metrics are null if the test set is empty.
        """
        spark = self.rows.sparkSession
        scores_df = score(price_models.predictions(self.test), ["model"]).select(
            "model", "n", "rmsle", "mean_prediction"
        )
        score_rows, n_train = run_in_parallel(
            spark, [scores_df.collect, self.train.count]
        )
        metrics = dict.fromkeys(price_models.models, (0, None, None)) | {
            name: values for name, *values in score_rows
        }
        comparison_df = create_local_dataframe(
            spark,
            [
                (name, order, n_train, *metrics[name])
                for order, name in enumerate(price_models.models, start=1)
            ],
            "model string, model_order int, n_train long, n_test long, rmsle double, mean_prediction double",
        )
        return rank_by_rmsle(comparison_df.coalesce(1), "model_order")
