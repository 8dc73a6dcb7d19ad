"""Queries that fit, apply, validate and diagnose linear price models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.numeric import round_half_even
from pricewright.models import LINEAR_ONLY, LeastSquares, OnLogPrices, PriceModels
from pricewright.operators import evaluation
from pricewright.operators.preparation import drop_missing_target
from pricewright.plans import linear_studies, resampling
from pricewright.plans.training import (
    publish_models,
    load_published_models,
    predict_and_publish,
)
from pricewright.queries.warehouse import (
    CATEGORICAL_FEATURES,
    LISTING_FEATURES,
    NUMERIC_FEATURES,
    PRICE_PER_SQFT_COLUMNS,
    SALE_DATE_COLUMN,
    STANDARD_FEATURES,
    TARGET,
    WIDE_FEATURES,
    build_temporal_holdout,
    houses,
    read_current_listings,
    get_results_folder,
)
from pricewright.spec import FeatureSpec

LASSO_PENALTIES = (100, 300, 1000, 3000, 10000, 30000)
ROBUST_THRESHOLD = 50_000
GRID_CELL_WIDTH = 25_000
ERRORS_PER_NEIGHBORHOOD = 5


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model on all houses with a sale price and return its coefficients."""
    return linear_studies.coefficients(houses(spark, data_dir), STANDARD_FEATURES)


def robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Huber regression coefficients, which are robust to outliers such as mistyped prices and family sales."""
    return linear_studies.fit_huber_regression(
        houses(spark, data_dir), STANDARD_FEATURES, ROBUST_THRESHOLD
    )


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso path, showing which numeric features keep nonzero coefficients as the penalty increases."""
    return linear_studies.fit_lasso_path(
        houses(spark, data_dir), FeatureSpec(NUMERIC_FEATURES, ()), LASSO_PENALTIES
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection, adding the best remaining feature at each step until none improves the model."""
    return linear_studies.run_forward_selection(houses(spark, data_dir), WIDE_FEATURES)


def feature_set_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every combination of two area features and two categorical features by error on the temporal holdout."""
    return linear_studies.search_feature_sets(
        build_temporal_holdout(spark, data_dir, LISTING_FEATURES)
    )


def neighborhood_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per neighborhood to estimate local prices per square foot."""
    return linear_studies.fit_segment_models(
        houses(spark, data_dir), "neighborhood", PRICE_PER_SQFT_COLUMNS, TARGET
    )


def neighborhood_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and size-adjusted price level of each neighborhood."""
    return linear_studies.compute_price_levels(
        houses(spark, data_dir), "neighborhood", STANDARD_FEATURES.continuous, TARGET
    )


def quarterly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a size-adjusted quarterly price index, showing the time trend that no model feature captures."""
    sales = houses(spark, data_dir).withColumn(
        "quarter_start", F.trunc(SALE_DATE_COLUMN, "quarter")
    )
    return linear_studies.compute_price_levels(
        sales, "quarter_start", STANDARD_FEATURES.continuous, TARGET
    )


def log_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear models fitted on raw and log-transformed prices, evaluated on the temporal holdout."""
    holdout = build_temporal_holdout(spark, data_dir)
    comparison = holdout.compare(
        holdout.fit({"raw": LeastSquares(), "log": OnLogPrices(LeastSquares())})
    )
    return comparison.select(
        F.col("model").alias("target_scale"),
        "n_train",
        "n_test",
        "rmsle",
        "mean_prediction",
    )


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model, refitting the preprocessing in each fold."""
    return resampling.cross_validate(houses(spark, data_dir), STANDARD_FEATURES).drop(
        "bias"
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining by evaluating each year with a model trained on all earlier years."""
    return resampling.yearly_backtest(
        houses(spark, data_dir), STANDARD_FEATURES, SALE_DATE_COLUMN
    )


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and reload the linear model, then write its prediction for every current listing."""
    model_folder = get_results_folder(spark, data_dir, "score_listings_model")
    publish_models(
        PriceModels.fit(houses(spark, data_dir), STANDARD_FEATURES, LINEAR_ONLY),
        model_folder,
    )
    listings = read_current_listings(spark, data_dir)
    output_folder = get_results_folder(spark, data_dir, "score_listings")
    return predict_and_publish(
        listings,
        ["listing_id", "event_id"],
        load_published_models(model_folder),
        output_folder,
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted prices for the temporal holdout, using a linear model trained on earlier sales."""
    return _predict_test_sales(spark, data_dir, ["id"]).select(
        "id", "actual", "prediction"
    )


def rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSLE of ``predict``, both exact and rounded for reporting."""
    metrics = evaluation.score(_predict_test_sales(spark, data_dir)).selectExpr(
        "n AS n_test", "rmsle AS rmsle_exact"
    )
    return metrics.withColumn("rmsle", round_half_even("rmsle_exact"))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's RMSLE and bias per category on the temporal holdout."""
    return evaluation.error_by_segment(
        _predict_test_sales(spark, data_dir, CATEGORICAL_FEATURES), CATEGORICAL_FEATURES
    )


def predicted_vs_actual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the linear model's predicted and actual prices into a 2D histogram."""
    return evaluation.scatter_grid(_predict_all_sales(spark, data_dir), GRID_CELL_WIDTH)


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales per neighborhood with the largest absolute log error under the linear model."""
    top_errors = evaluation.largest_errors(
        _predict_all_sales(spark, data_dir),
        "neighborhood",
        "id",
        ERRORS_PER_NEIGHBORHOOD,
    )
    return top_errors.select(
        "id", "neighborhood", "place", TARGET, "prediction", "log_error"
    )


def _predict_test_sales(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    holdout = build_temporal_holdout(spark, data_dir)
    return holdout.fit(LINEAR_ONLY).predictions(holdout.test, keep)


def _predict_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = houses(spark, data_dir)
    models = PriceModels.fit(sales, STANDARD_FEATURES, LINEAR_ONLY)
    return models.price(drop_missing_target(sales, TARGET)).withColumn(
        "actual", F.col(TARGET)
    )
