"""Queries that run a streaming job until all available input is processed and return its stored output.

When rerun with the same ``state_dir``, a query processes only the files that arrived since the previous run. Without
a ``state_dir``, it starts from scratch in a new directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.models import LINEAR_ONLY, PriceModels
from pricewright.operators.encoding import CategoryEncoder
from pricewright.operators.scaling import Scaler
from pricewright.plans.training import publish_models, load_published_models
from pricewright.queries.warehouse import (
    AREA_FEATURES,
    CATEGORICAL_FEATURES,
    LISTING_FEATURES,
    PRICE_PER_SQFT_COLUMNS,
    SALE_DATE_COLUMN,
    STANDARD_FEATURES,
    TARGET,
    houses,
    get_state_folder,
)
from pricewright.sources.csv_lines import CsvFeed
from pricewright.sources.tables import read_table, stream_table
from pricewright.streaming.csv_ingest import CsvIngest
from pricewright.streaming.listings import (
    CurrentListings,
    ListingEventScorer,
    FeatureDriftMonitor,
    UnseenCategoryMonitor,
)
from pricewright.streaming.refit import IncrementalLinearFit
from pricewright.streaming.valuer_scores import WeeklyValuerScores


def stream_load_csv(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest incoming CSV lines into a typed table, quarantine malformed lines, and return each file's status."""
    feed = CsvFeed.of(read_table(spark, data_dir, "csv_sources"))
    job = CsvIngest(feed, get_state_folder(spark, state_dir, "csv-ingest"))
    job.start(stream_table(spark, data_dir, "csv_lines")).awaitTermination()
    return job.status()


def stream_score_listings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Predict a price for each incoming listing event using the saved linear model."""
    model_folder = get_state_folder(spark, state_dir, "models")
    if not model_folder.exists():
        publish_models(
            PriceModels.fit(houses(spark, data_dir), STANDARD_FEATURES, LINEAR_ONLY),
            model_folder,
        )
    job = ListingEventScorer(
        load_published_models(model_folder),
        get_state_folder(spark, state_dir, "event-prices"),
    )
    job.start(stream_table(spark, data_dir, "listings")).awaitTermination()
    return job.read()


def stream_current_listings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each listing's current features by upserting its revisions."""
    job = CurrentListings(
        LISTING_FEATURES.raw, get_state_folder(spark, state_dir, "current-listings")
    )
    job.start(stream_table(spark, data_dir, "listings")).awaitTermination()
    return job.read()


def stream_feature_monitor(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Monitor the area features by week for missing values and drift from the training mean."""
    scaler = Scaler.fit(houses(spark, data_dir), AREA_FEATURES)
    job = FeatureDriftMonitor(
        scaler, get_state_folder(spark, state_dir, "feature-monitor")
    )
    job.start(stream_table(spark, data_dir, "listings")).awaitTermination()
    return job.read()


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report categories in incoming listings that do not appear in the training data."""
    encoder = CategoryEncoder.fit(houses(spark, data_dir), CATEGORICAL_FEATURES)
    job = UnseenCategoryMonitor(
        encoder, get_state_folder(spark, state_dir, "unseen-categories")
    )
    job.start(stream_table(spark, data_dir, "listings")).awaitTermination()
    return job.read()


def stream_weekly_rmsle(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update each valuer's weekly RMSLE as estimates and closings arrive."""
    job = WeeklyValuerScores(get_state_folder(spark, state_dir, "valuer-scores"))
    job.start(
        stream_table(spark, data_dir, "estimates"),
        stream_table(spark, data_dir, "closings"),
    ).awaitTermination()
    return job.read()


def stream_linear_refit(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally refit the price-per-square-foot model as sales arrive and return its coefficients as of each year."""
    job = IncrementalLinearFit(
        PRICE_PER_SQFT_COLUMNS,
        TARGET,
        SALE_DATE_COLUMN,
        get_state_folder(spark, state_dir, "running-fit"),
    )
    job.start(stream_table(spark, data_dir, "houses")).awaitTermination()
    return job.read()
