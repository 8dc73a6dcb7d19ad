"""Fitted models bundled with the feature preprocessing used to train them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.functions.numeric import clamp_nonnegative
from pricewright.models.base import Model, Regressor, load_model, save_model
from pricewright.models.linear import LeastSquares
from pricewright.models.trees import RandomForest
from pricewright.operators.preparation import Preparation, drop_missing_target
from pricewright.session import run_in_parallel
from pricewright.spec import FeatureSpec
from pricewright.storage.location import Location

# Names of the two standard models. The linear model is registered first, so it wins ties.
LINEAR = "Linear Regression"
FOREST = "Random Forest"
STANDARD_REGRESSORS: Mapping[str, Regressor] = {
    LINEAR: LeastSquares(),
    FOREST: RandomForest(),
}
LINEAR_ONLY: Mapping[str, Regressor] = {LINEAR: STANDARD_REGRESSORS[LINEAR]}
FOREST_ONLY: Mapping[str, Regressor] = {FOREST: STANDARD_REGRESSORS[FOREST]}


@dataclass(frozen=True)
class PriceModels:
    """Named models, in registration order, that share one preprocessor. They are saved and loaded as a unit."""

    preparation: Preparation
    models: Mapping[str, Model]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        spec: FeatureSpec,
        regressors: Mapping[str, Regressor] = STANDARD_REGRESSORS,
    ) -> PriceModels:
        """Fit the preprocessor on all raw rows, and the models on the rows that have a price."""
        preparation = Preparation.fit(df, spec)
        return cls.train(
            preparation,
            preparation.transform(drop_missing_target(df, spec.target)),
            regressors,
        )

    @classmethod
    def train(
        cls,
        preparation: Preparation,
        train_df: DataFrame,
        regressors: Mapping[str, Regressor],
    ) -> PriceModels:
        """Fit all regressors in parallel on the same preprocessed DataFrame."""
        spec = preparation.spec
        key = spec.key if spec.key in train_df.columns else None
        tasks = [
            partial(regressor.fit, train_df, spec.prepared, spec.target, key)
            for regressor in regressors.values()
        ]
        return cls(
            preparation,
            dict(zip(regressors, run_in_parallel(train_df.sparkSession, tasks))),
        )

    def only(self, model_name: str) -> PriceModels:
        return PriceModels(self.preparation, {model_name: self.models[model_name]})

    def price(self, df: DataFrame, model_name: str | None = None) -> DataFrame:
        """Predict prices for raw rows with the named model, defaulting to the first.

        Adds the preprocessed columns, ``has_unseen``, a non-negative ``prediction``, and ``was_clamped``.
        """
        model = self.models[model_name or next(iter(self.models))]
        return model.predict(self.preparation.transform(df), "prediction").withColumns(
            {
                "was_clamped": F.col("prediction") < 0,
                "prediction": clamp_nonnegative("prediction"),
            }
        )

    def predictions(
        self, prepared_df: DataFrame, keep_cols: Sequence[str] = (), clamp: bool = True
    ) -> DataFrame:
        """Return ``(*keep_cols, actual, model_order, model, prediction)`` per row and model, in a single scan."""
        model_structs = []
        for order, (name, model) in enumerate(self.models.items(), start=1):
            output_col = f"_model_{order}"
            prepared_df = model.predict(prepared_df, output_col)
            prediction = clamp_nonnegative(output_col) if clamp else F.col(output_col)
            model_structs.append(
                F.struct(
                    F.lit(order).alias("model_order"),
                    F.lit(name).alias("model"),
                    prediction.alias("prediction"),
                )
            )
        actual = column(self.preparation.spec.target).alias("actual")
        return prepared_df.select(
            *map(column, keep_cols), actual, F.inline(F.array(*model_structs))
        )

    def save(self, location: Location) -> None:
        (location / "models.json").write_json(list(self.models))
        save_tasks = [
            partial(save_model, model, location / f"model-{order}")
            for order, model in enumerate(self.models.values(), start=1)
        ]
        run_in_parallel(
            location.spark,
            [partial(self.preparation.save, location / "preparation"), *save_tasks],
        )

    @classmethod
    def load(cls, location: Location) -> PriceModels:
        names = (location / "models.json").read_json()
        models = {
            name: load_model(location / f"model-{order}")
            for order, name in enumerate(names, start=1)
        }
        return cls(Preparation.load(location / "preparation"), models)
