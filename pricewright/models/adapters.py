"""Regressor adapters for wrapping MLlib estimators and for training on log-transformed prices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.functions.numeric import as_number, log_price
from pricewright.models.base import Model, Regressor, load_model, save_model
from pricewright.operators.preparation import assemble_feature_vector
from pricewright.storage.location import Location


@dataclass(frozen=True)
class MllibRegressor:
    """Adapter for any ``pyspark.ml`` regressor, such as ``GeneralizedLinearRegression(family="gamma")``."""

    estimator: Estimator

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        key: str | None = None,
    ) -> MllibModel:
        has_null = F.exists(
            F.array(*map(as_number, (*features, target))), lambda value: value.isNull()
        )
        n_rows, n_incomplete = df.agg(F.count("*"), F.count_if(has_null)).first()
        if n_incomplete or not n_rows:
            raise DataError(
                f"cannot train on {n_rows} rows of which {n_incomplete} have missing values"
            )
        train_df = df.select(
            assemble_feature_vector(features).alias("_features"),
            as_number(target).alias("_label"),
        )
        column_params = {
            "featuresCol": "_features",
            "labelCol": "_label",
            "predictionCol": "_prediction",
        }
        param_map = {
            self.estimator.getParam(name): value
            for name, value in column_params.items()
        }
        return MllibModel(tuple(features), self.estimator.fit(train_df, param_map))


@dataclass(frozen=True)
class MllibModel(Model):
    features: tuple[str, ...]
    fitted: Transformer

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        predictions_df = self.fitted.transform(
            df.withColumn("_features", assemble_feature_vector(self.features))
        )
        return predictions_df.withColumn(output_col, F.col("_prediction")).drop(
            "_features", "_prediction"
        )

    def save(self, location: Location) -> None:
        (location / "inputs.json").write_json(self.features)
        PipelineModel([self.fitted]).save((location / "mllib").path)

    @classmethod
    def load(cls, location: Location) -> MllibModel:
        features = tuple((location / "inputs.json").read_json())
        return cls(features, PipelineModel.load((location / "mllib").path).stages[0])


@dataclass(frozen=True)
class OnLogPrices:
    """Fits a regressor on ``ln(1 + price)``, so that minimizing squared error minimizes RMSLE."""

    regressor: Regressor

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        key: str | None = None,
    ) -> LogPriceModel:
        return LogPriceModel(
            self.regressor.fit(
                df.withColumn(target, log_price(target)), features, target, key
            )
        )


@dataclass(frozen=True)
class LogPriceModel(Model):
    """Converts log-scale predictions back to prices, without correcting for retransformation bias."""

    on_logs: Model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.on_logs.predict(df, output_col).withColumn(
            output_col, F.expm1(output_col)
        )

    def save(self, location: Location) -> None:
        save_model(self.on_logs, location / "on_logs")

    @classmethod
    def load(cls, location: Location) -> LogPriceModel:
        return cls(load_model(location / "on_logs"))
