"""Model versioning and promotion: the active model is replaced only by one that scores better."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.models import LeastSquares, PriceModels, Regressor
from pricewright.operators.evaluation import rank_by_rmsle, score
from pricewright.operators.reshape import create_local_dataframe
from pricewright.session import run_in_parallel
from pricewright.spec import FeatureSpec
from pricewright.storage.versions import VersionedFolder


class ModelVersionMetrics(NamedTuple):
    """Train/test row counts and test score of a model version. ``rmsle`` is null if there are no test rows."""

    model: str
    n_train: int
    n_test: int
    rmsle: float | None


class ModelRegistry:
    """Stores model versions and the history of which one is active.

    A version is fully written before it is referenced, and the active pointer is updated atomically. A crash at any
    point therefore leaves either the previous or the new version active, never a partially written one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = VersionedFolder(spark, f"{path}/versions")
        self._pointer = VersionedFolder(spark, f"{path}/active")

    def register(self, fitted: PriceModels, metrics: ModelVersionMetrics) -> str:
        """Save a model version with its metrics and return its id."""
        with self._versions.publish() as version:
            fitted.save(version / "models")
            (version / "trial.json").write_json(metrics._asdict())
        return version.path.rpartition("/")[2]

    def activate(self, version_id: str) -> None:
        """Activate a registered version. Pass an earlier version id to roll back."""
        if not (self._versions.root / version_id / "trial.json").exists():
            raise FileNotFoundError(f"there is no complete version {version_id}")
        if version_id != self.active_id():
            with self._pointer.publish() as pointer:
                (pointer / "version.json").write_json(version_id)

    def active_id(self) -> str | None:
        return (
            (self._pointer.current() / "version.json").read_json()
            if self._pointer.exists()
            else None
        )

    def active(self) -> tuple[PriceModels, ModelVersionMetrics]:
        """Load the active version and the metrics it was registered with."""
        version = (
            self._versions.root / (self._pointer.current() / "version.json").read_json()
        )
        return PriceModels.load(version / "models"), ModelVersionMetrics(
            **(version / "trial.json").read_json()
        )


def train_and_promote_best(
    registry: ModelRegistry,
    training_sets: Mapping[str, DataFrame],
    test_df: DataFrame,
    spec: FeatureSpec,
    regressor: Regressor = LeastSquares(),
    incumbent_name: str | None = None,
) -> DataFrame:
    """Train and register a version per labeled training set, and activate the one that scores best on ``test_df``.

    The currently active version is evaluated as the first candidate, under ``incumbent_name`` if given and its own name
    otherwise. A later version is promoted only if it beats the rounded score of all earlier ones. Returns
    ``(model, n_train, n_test, rmsle, is_active)``.
    """
    spark = test_df.sparkSession

    def evaluate(name: str, fitted: PriceModels, n_train: int) -> ModelVersionMetrics:
        predictions = fitted.predictions(fitted.preparation.transform(test_df))
        return ModelVersionMetrics(
            name, n_train, *score(predictions).select("n", "rmsle").first()
        )

    def train(
        name: str, train_df: DataFrame
    ) -> tuple[PriceModels, ModelVersionMetrics]:
        fitted = PriceModels.fit(train_df, spec, {name: regressor})
        return fitted, evaluate(name, fitted, train_df.count())

    metrics_by_version: dict[str, ModelVersionMetrics] = {}
    if incumbent_id := registry.active_id():
        fitted, saved_metrics = registry.active()
        metrics_by_version[incumbent_id] = evaluate(
            incumbent_name or saved_metrics.model, fitted, saved_metrics.n_train
        )
    for fitted, metrics in run_in_parallel(
        spark, [partial(train, name, df) for name, df in training_sets.items()]
    ):
        version_id = registry.register(fitted, metrics)
        if not metrics_by_version:
            registry.activate(version_id)
        metrics_by_version[version_id] = metrics

    metrics_df = create_local_dataframe(
        spark,
        [
            (*metrics, version_id, order)
            for order, (version_id, metrics) in enumerate(metrics_by_version.items())
        ],
        "model string, n_train long, n_test long, rmsle double, version_id string, seniority int",
    )
    ranked = rank_by_rmsle(metrics_df.coalesce(1), "seniority").withColumn(
        "is_active", F.col("place") == 1
    )
    registry.activate(ranked.filter("is_active").first().version_id)
    return ranked.select(*ModelVersionMetrics._fields, "is_active")
