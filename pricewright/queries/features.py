"""Queries that impute, scale, encode and split the sales data, and apply the fitted preprocessing to listings."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import numeric
from pricewright.functions.columns import as_category
from pricewright.functions.periods import month_start
from pricewright.operators.drift import drift_by_period
from pricewright.operators.encoding import CategoryEncoder, fill_with_modes
from pricewright.operators.feeds import deduplicate_events
from pricewright.operators.preparation import (
    Preparation,
    assemble_feature_vector,
    select_model_columns,
)
from pricewright.operators.reshape import nan_to_null
from pricewright.operators.scaling import Scaler
from pricewright.operators.selection import select_features
from pricewright.plans.features import (
    preprocess_with_subset_stats,
    publish_feature_table,
    publish_train_test_split,
)
from pricewright.queries.warehouse import (
    ENCODED_FEATURES,
    TEST_START_DATE,
    HOUSE_RULES,
    LISTING_FEATURES,
    NUMERIC_FEATURES,
    SALE_DATE_COLUMN,
    STANDARD_FEATURES,
    TARGET,
    TEXT_FEATURES,
    houses,
    get_results_folder,
)
from pricewright.sources.tables import read_table
from pricewright.spec import encoded_name, scaled_name
from pricewright.storage.location import new_scratch_location


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the imputed, scaled and encoded features of every house, along with the fitted preprocessing state."""
    output = get_results_folder(spark, data_dir, "preprocess_features")
    return publish_feature_table(houses(spark, data_dir), STANDARD_FEATURES, output)


def project_features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the sales table to its key, its target and the raw features chosen by the standard selection rules."""
    sales = houses(spark, data_dir)
    return nan_to_null(select_model_columns(sales, select_features(sales, HOUSE_RULES)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each house's feature vector as an array: scaled features first, then encoded features."""
    sales = houses(spark, data_dir)
    prepared = Preparation.fit(sales, STANDARD_FEATURES).transform(sales)
    return prepared.select(
        "id",
        vector_to_array(assemble_feature_vector(STANDARD_FEATURES.prepared)).alias(
            "features"
        ),
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric feature with its exact median."""
    sales = houses(spark, data_dir)
    return (
        Scaler.fit(sales, NUMERIC_FEATURES)
        .fill(sales)
        .select("id", *NUMERIC_FEATURES, "n_filled")
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each categorical column with its mode."""
    return fill_with_modes(houses(spark, data_dir), TEXT_FEATURES).select(
        "id", *TEXT_FEATURES, "n_filled"
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation value, mean and scale of each numeric feature."""
    return Scaler.fit(houses(spark, data_dir), NUMERIC_FEATURES).statistics(spark)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each numeric feature to z-scores."""
    sales = houses(spark, data_dir)
    return (
        Scaler.fit(sales, NUMERIC_FEATURES)
        .transform(sales)
        .select("id", *map(scaled_name, NUMERIC_FEATURES))
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted category-to-code mapping of each categorical column."""
    return CategoryEncoder.fit(houses(spark, data_dir), ENCODED_FEATURES).code_table()


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each category as its index in the column's category dictionary."""
    sales = houses(spark, data_dir)
    return (
        CategoryEncoder.fit(sales, ENCODED_FEATURES)
        .transform(sales)
        .select("id", *map(encoded_name, ENCODED_FEATURES))
    )


def category_as_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each house's dwelling code to the string used for label encoding."""
    return houses(spark, data_dir).select(
        "id", "dwellingcode", as_category("dwellingcode").alias("category")
    )


def log1p_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log1p to each house's price, giving the scale on which errors are measured."""
    return houses(spark, data_dir).select(
        "id", TARGET, numeric.log_price(TARGET).alias("log_price")
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house's price per square foot of living area, rounded half-even (as in reports) to 2 and 4 decimals."""
    price_per_sqft = F.try_divide(TARGET, "grlivarea")
    return houses(spark, data_dir).select(
        "id",
        numeric.round_half_even(price_per_sqft, 2).alias("per_sqft_2"),
        numeric.round_half_even(price_per_sqft, 4).alias("per_sqft_4"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an exact 80/20 train/test split of the houses that have a sale price."""
    split_df = publish_train_test_split(
        houses(spark, data_dir),
        STANDARD_FEATURES,
        get_results_folder(spark, data_dir, "train_test_split"),
    )
    return split_df.select("id", TARGET, "is_test")


def transform_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing on the houses, save and reload it, and apply it to the deduplicated listing events."""
    state_location = new_scratch_location(spark, "preparation")
    Preparation.fit(houses(spark, data_dir), STANDARD_FEATURES).save(state_location)
    events = deduplicate_events(
        read_table(spark, data_dir, "listings"), ["listing_id", *STANDARD_FEATURES.raw]
    )
    prepared = Preparation.load(state_location).transform(events)
    return prepared.select(
        "event_id", "listing_id", *STANDARD_FEATURES.prepared, "has_unseen"
    )


def preprocess_without_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess every house using statistics from the training period only, to avoid data leakage."""
    prepared = preprocess_with_subset_stats(
        houses(spark, data_dir),
        STANDARD_FEATURES,
        F.col(SALE_DATE_COLUMN) < TEST_START_DATE,
    )
    return prepared.select("id", "in_fit", *STANDARD_FEATURES.prepared, "has_unseen")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of each feature in the listing events, using the houses as the baseline."""
    events = deduplicate_events(
        read_table(spark, data_dir, "listings"), ["event_time", *LISTING_FEATURES.raw]
    )
    events_with_month = events.withColumn("month_start", month_start("event_time"))
    return drift_by_period(
        houses(spark, data_dir), events_with_month, LISTING_FEATURES, "month_start"
    )
