"""Queries that train tree ensembles, compare them with the linear model, and explain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.numeric import round_half_even
from pricewright.models import (
    FOREST,
    FOREST_ONLY,
    BoostedTrees,
    OnLogPrices,
    PriceModels,
    explain,
)
from pricewright.operators.reshape import create_local_dataframe
from pricewright.plans import training
from pricewright.plans.dependence import partial_dependence_by_decile
from pricewright.plans.intervals import compute_prediction_intervals
from pricewright.plans.markets import compare_models_by_market
from pricewright.queries.warehouse import (
    STANDARD_FEATURES,
    WIDE_FEATURES,
    build_temporal_holdout,
    houses,
    read_current_listings,
    build_random_holdout,
    get_results_folder,
)

TRIED_DEPTHS = (4, 7, 10)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear model and the forest on the same training set, save both, and return their training metrics."""
    return training.train_and_publish(
        build_random_holdout(spark, data_dir),
        get_results_folder(spark, data_dir, "train_models"),
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models on the same test set, summarise their predictions and flag the better one."""
    holdout = build_random_holdout(spark, data_dir)
    comparison = training.publish_evaluation(
        holdout, holdout.fit(), get_results_folder(spark, data_dir, "evaluate_models")
    )
    return comparison.selectExpr(
        "model",
        "n_test",
        "rmsle",
        "min_prediction",
        "max_prediction",
        "mean_prediction",
        "place = 1 AS is_best",
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model with the best test score, and return its name and score."""
    holdout = build_random_holdout(spark, data_dir)
    comparison = training.publish_best_model(
        holdout, holdout.fit(), get_results_folder(spark, data_dir, "best_model")
    )
    return comparison.filter("place = 1").select(
        "model", "n_test", round_half_even("rmsle").alias("rmsle")
    )


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual prices for both models, with the scatter plot's RMSLE and identity line endpoints."""
    holdout = build_random_holdout(spark, data_dir)
    predictions = training.publish_predicted_vs_actual(
        holdout,
        holdout.fit(),
        get_results_folder(spark, data_dir, "predicted_vs_actual"),
    )
    return predictions.select(
        "model",
        "id",
        "actual",
        "is_test",
        "prediction",
        "rmsle",
        "min_actual",
        "max_actual",
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's price with a random forest trained on all houses that have a sale price."""
    fitted = PriceModels.fit(houses(spark, data_dir), STANDARD_FEATURES, FOREST_ONLY)
    return fitted.price(read_current_listings(spark, data_dir)).select(
        "listing_id", "event_id", "prediction"
    )


def explain_forest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the forest's prediction for each listing into a base price plus one contribution per feature."""
    fitted = PriceModels.fit(houses(spark, data_dir), STANDARD_FEATURES, FOREST_ONLY)
    listings = fitted.preparation.transform(read_current_listings(spark, data_dir))
    contributions = explain.compute_contributions(
        fitted.models[FOREST], listings, ["listing_id", "event_id"]
    )
    name_pairs = zip(STANDARD_FEATURES.prepared, STANDARD_FEATURES.raw)
    return contributions.withColumnsRenamed(
        {
            f"{prepared}_contribution": f"{raw}_contribution"
            for prepared, raw in name_pairs
        }
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standard feature's importance: its share of the forest's total reduction in squared error."""
    forest = build_random_holdout(spark, data_dir).fit(FOREST_ONLY).models[FOREST]
    return create_local_dataframe(
        spark, forest.importances().items(), "feature string, importance double"
    )


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 of 14 features by importance, from a forest trained on all houses that have a sale price."""
    forest = PriceModels.fit(
        houses(spark, data_dir), WIDE_FEATURES, FOREST_ONLY
    ).models[FOREST]
    return explain.top_importances(spark, forest.importances())


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in the forest's test error when each feature is permuted."""
    holdout = build_random_holdout(spark, data_dir)
    return explain.permutation_importance(
        holdout.fit(FOREST_ONLY).models[FOREST], holdout.test, holdout.spec
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's mean prediction at each decile of each area feature, holding the other features fixed."""
    sales = houses(spark, data_dir)
    return partial_dependence_by_decile(
        sales, PriceModels.fit(sales, STANDARD_FEATURES, FOREST_ONLY), FOREST
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's max depth on a holdout of the latest sales, and save the best forest."""
    output = get_results_folder(spark, data_dir, "forest_tuning")
    return training.tune_forest_depth(
        build_temporal_holdout(spark, data_dir), TRIED_DEPTHS, output
    )


def forest_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's prediction for each house, with an 80% prediction interval."""
    return compute_prediction_intervals(build_random_holdout(spark, data_dir))


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the latest sales with boosted trees trained on the log prices of earlier sales."""
    holdout = build_temporal_holdout(spark, data_dir)
    fitted = holdout.fit({"Boosted Trees": OnLogPrices(BoostedTrees())})
    return fitted.predictions(holdout.test, ["id"]).select("id", "actual", "prediction")


def price_models_by_zoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess, train and compare both models separately for each zoning market that has enough rows."""
    output = get_results_folder(spark, data_dir, "price_models_by_zoning")
    return compare_models_by_market(
        houses(spark, data_dir), STANDARD_FEATURES, "zoning", output
    )
