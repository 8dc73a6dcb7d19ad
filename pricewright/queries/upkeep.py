"""Maintenance queries that update the sales table, the fitted statistics and the active model.

Queries that accept a ``state_dir`` resume from the state saved there. Without one, they start in a new directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.feeds import get_priced_closings
from pricewright.operators.preparation import drop_missing_target
from pricewright.plans.amendments import SalesTable, compute_monthly_scaler_stats
from pricewright.plans.promotion import ModelRegistry, train_and_promote_best
from pricewright.queries.warehouse import (
    AREA_FEATURES,
    SALE_DATE_COLUMN,
    STANDARD_FEATURES,
    TARGET,
    houses,
    read_current_listings,
    get_state_folder,
)
from pricewright.sources.tables import read_table
from pricewright.storage.location import staged

# The initial model trains on sales before CURRENT_MODEL_CUTOFF. Closings on or after RETRAINING_CUTOFF form the test set.
CURRENT_MODEL_CUTOFF = date(2020, 1, 1)
RETRAINING_CUTOFF = date(2025, 6, 1)


def merge_amendments(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Create the sales table if absent, merge in corrections, late-arriving sales and deletes, and return it."""
    table = SalesTable(get_state_folder(spark, state_dir, "sales"))
    table.create_if_absent(houses(spark, data_dir))
    table.merge(read_table(spark, data_dir, "amendments"))
    return table.read()


def refresh_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, mean and scale of each area feature after applying each month of amendments."""
    return compute_monthly_scaler_stats(
        houses(spark, data_dir),
        read_table(spark, data_dir, "amendments"),
        AREA_FEATURES,
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Retrain the linear model with newly closed listings and promote it only if it outperforms the active model."""
    columns = [*STANDARD_FEATURES.raw, TARGET]
    sales = drop_missing_target(houses(spark, data_dir), TARGET)
    closings = get_priced_closings(read_table(spark, data_dir, "closings"))
    is_train = F.col("closed_at").cast("date") < RETRAINING_CUTOFF
    registry = ModelRegistry(
        spark, get_state_folder(spark, state_dir, "registry").root.path
    )
    closed_listings = read_current_listings(spark, data_dir).join(
        closings, "listing_id"
    )
    with staged(closed_listings.select(*columns, "closed_at")) as staged_listings:
        initial_sets = (
            {}
            if registry.active_id()
            else {
                "current": sales.filter(F.col(SALE_DATE_COLUMN) < CURRENT_MODEL_CUTOFF)
            }
        )
        training_sets = initial_sets | {
            "retrained": sales.select(columns).union(
                staged_listings.filter(is_train).select(columns)
            )
        }
        return train_and_promote_best(
            registry,
            training_sets,
            staged_listings.filter(~is_train),
            STANDARD_FEATURES,
            incumbent_name="current",
        )
