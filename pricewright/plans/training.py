"""Jobs that train, evaluate, tune and apply models, and publish their outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.functions.numeric import round_half_even
from pricewright.models import (
    FOREST,
    STANDARD_REGRESSORS,
    PriceModels,
    RandomForest,
    Regressor,
)
from pricewright.operators.evaluation import goodness_of_fit, rank_by_rmsle, score
from pricewright.operators.lookup import LookupTable
from pricewright.plans.holdout import Holdout
from pricewright.storage.location import Location
from pricewright.storage.versions import VersionedFolder


def publish_models(fitted: PriceModels, output: VersionedFolder) -> None:
    """Publish the models and their fitted preprocessing state as ``models``."""
    with output.publish() as version:
        fitted.save(version / "models")


def load_published_models(folder: VersionedFolder) -> PriceModels:
    """Load the most recently published models from a folder."""
    return PriceModels.load(folder.current() / "models")


def train_and_publish(
    holdout: Holdout,
    output: VersionedFolder,
    regressors: Mapping[str, Regressor] = STANDARD_REGRESSORS,
) -> DataFrame:
    """Fit and publish the models, and return each model's goodness of fit on the training set."""
    fitted = holdout.fit(regressors)
    publish_models(fitted, output)
    train_metrics = goodness_of_fit(
        fitted.predictions(holdout.train, clamp=False), ["model", "model_order"]
    )
    return train_metrics.select(
        "model",
        "model_order",
        F.col("n").alias("n_train"),
        F.lit(len(holdout.spec.prepared)).alias("n_features"),
        "mean_actual",
        "mean_prediction",
        "r2",
    )


def write_evaluation(
    holdout: Holdout, fitted: PriceModels, folder: Location
) -> DataFrame:
    """Write the test set ``predictions`` and the model ``comparison``, and return the comparison.

    The comparison is computed from the stored predictions, so the two are always consistent. Its ``rmsle`` is rounded.
    """
    predictions = (folder / "predictions").write_table(
        fitted.predictions(holdout.test, [holdout.spec.key])
    )
    scores = score(predictions, ["model", "model_order"]).withColumnRenamed(
        "n", "n_test"
    )
    comparison = rank_by_rmsle(scores, "model_order").withColumn(
        "rmsle", round_half_even("rmsle")
    )
    return (folder / "comparison").write_table(comparison)


def publish_evaluation(
    holdout: Holdout, fitted: PriceModels, output: VersionedFolder
) -> DataFrame:
    """Publish the outputs of ``write_evaluation`` and return the comparison."""
    with output.publish() as version:
        return write_evaluation(holdout, fitted, version)


def publish_predicted_vs_actual(
    holdout: Holdout, fitted: PriceModels, output: VersionedFolder
) -> DataFrame:
    """Return each model's prediction for every row, with its test score and the chart's identity line endpoints.

    The test set predictions, which the chart plots, are published via ``publish_evaluation``.
    """
    metrics = publish_evaluation(holdout, fitted, output).select(
        "model_order", "rmsle", "min_actual", "max_actual"
    )
    predictions = fitted.predictions(holdout.rows, [holdout.spec.key, "is_test"])
    return LookupTable.of(metrics).join(predictions, ["model_order"])


def publish_best_model(
    holdout: Holdout, fitted: PriceModels, output: VersionedFolder
) -> DataFrame:
    """Publish only the top-ranked model from ``Holdout.compare``, and return the comparison."""
    comparison = holdout.compare(fitted)
    publish_models(fitted.only(comparison.filter("place = 1").first().model), output)
    return comparison


def tune_forest_depth(
    holdout: Holdout,
    depths: Sequence[int],
    output: VersionedFolder,
    forest: RandomForest = RandomForest(),
) -> DataFrame:
    """Fit a forest per max depth and publish the one with the best test score. Ties go to the shallowest."""
    sorted_depths = sorted(set(depths))
    forests = forest.fit_depths(
        holdout.train,
        holdout.spec.prepared,
        holdout.spec.target,
        sorted_depths,
        holdout.spec.key,
    )
    names = [f"{FOREST}, depth {depth}" for depth in sorted_depths]
    fitted = PriceModels(holdout.preparation, dict(zip(names, forests)))
    max_depth = F.element_at(F.lit(sorted_depths), F.col("model_order")).alias(
        "max_depth"
    )
    comparison = publish_best_model(holdout, fitted, output)
    return comparison.select(
        max_depth, "n_train", "n_test", "rmsle", F.expr("place = 1 AS is_chosen")
    )


def predict_and_publish(
    df: DataFrame, keys: Sequence[str], fitted: PriceModels, output: VersionedFolder
) -> DataFrame:
    """Predict prices for raw rows and publish ``predictions``: ``(*keys, prediction, was_clamped, has_unseen)``."""
    predictions = fitted.price(df).select(
        *map(column, keys), "prediction", "was_clamped", "has_unseen"
    )
    with output.publish() as version:
        return (version / "predictions").write_table(predictions)
