"""Warehouse definitions shared by the built-in queries: column groups, standard feature specs and dates."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.feeds import current_listings
from pricewright.plans.holdout import Holdout
from pricewright.sources.tables import read_table
from pricewright.spec import DatasetRules, FeatureSpec
from pricewright.storage.location import (
    Location,
    new_scratch_location,
    get_shared_folder,
)
from pricewright.storage.versions import VersionedFolder

TARGET = "saleprice"
SALE_DATE_COLUMN = "saledate"
AREA_FEATURES = ("grlivarea", "totalbsmtsf", "lotarea", "garagearea")
CATEGORICAL_FEATURES = ("neighborhood", "housestyle", "bldgtype", "roofstyle")
NUMERIC_FEATURES = (
    "dwellingcode",
    "lotfrontage",
    "grlivarea",
    "totalbsmtsf",
    "lotarea",
    "garagearea",
    "centerdist",
    "quality",
    "yearbuilt",
    "bedrooms",
)
NUMERIC_COLUMNS = (*NUMERIC_FEATURES, TARGET)
TEXT_FEATURES = ("zoning", "street", *CATEGORICAL_FEATURES, "poolgrade", "saletype")
# Includes a high-cardinality column and an integer-coded categorical column.
ENCODED_FEATURES = (*CATEGORICAL_FEATURES, "street", "dwellingcode")

STANDARD_FEATURES = FeatureSpec(AREA_FEATURES[:2], CATEGORICAL_FEATURES[:2])
LISTING_FEATURES = FeatureSpec(AREA_FEATURES, CATEGORICAL_FEATURES)
WIDE_FEATURES = FeatureSpec(NUMERIC_FEATURES, CATEGORICAL_FEATURES)
HOUSE_RULES = DatasetRules(
    TARGET,
    "id",
    preferred_continuous=AREA_FEATURES,
    preferred_categorical=CATEGORICAL_FEATURES,
)
PRICE_PER_SQFT_COLUMNS = {
    "grlivarea": "per_living_sqft",
    "totalbsmtsf": "per_basement_sqft",
}

TEST_START_DATE = date(2024, 1, 1)


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses")


def read_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard features from the latest event of each listing."""
    return current_listings(
        read_table(spark, data_dir, "listings"), STANDARD_FEATURES.raw
    )


def build_random_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Build a train/test split on the standard features, holding out a random 20% of the priced houses."""
    return Holdout.at_random(houses(spark, data_dir), STANDARD_FEATURES)


def build_temporal_holdout(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = STANDARD_FEATURES
) -> Holdout:
    """Build a train/test split on preprocessed features, holding out sales on or after ``TEST_START_DATE``."""
    return Holdout.by_date(
        houses(spark, data_dir), spec, SALE_DATE_COLUMN, TEST_START_DATE
    )


def get_results_folder(
    spark: SparkSession, data_dir: str, query_name: str
) -> VersionedFolder:
    """Return the output folder of a batch query for this warehouse. A rerun overwrites the outputs."""
    warehouse_id = hashlib.sha256(str(data_dir).rstrip("/").encode()).hexdigest()[:12]
    return VersionedFolder(
        spark, (get_shared_folder(spark) / "results" / warehouse_id / query_name).path
    )


def get_state_folder(
    spark: SparkSession, state_dir: str | None, name: str
) -> VersionedFolder:
    """Return the state folder of a resumable query: under ``state_dir`` if set, otherwise a new scratch folder."""
    folder = (
        Location(spark, state_dir) / name
        if state_dir
        else new_scratch_location(spark, name)
    )
    return VersionedFolder(spark, folder.path)
