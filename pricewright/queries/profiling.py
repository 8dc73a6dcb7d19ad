"""Exact and approximate profiling queries on the sales table before imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators import histograms, profile, selection, sketches
from pricewright.operators.moments import compute_correlations
from pricewright.operators.quantiles import summarize
from pricewright.operators.reshape import create_local_dataframe, nan_to_null
from pricewright.operators.split import compute_test_size
from pricewright.plans.profile_report import write_profile
from pricewright.queries.warehouse import (
    HOUSE_RULES,
    NUMERIC_COLUMNS,
    SALE_DATE_COLUMN,
    STANDARD_FEATURES,
    TARGET,
    TEXT_FEATURES,
    houses,
    get_results_folder,
)

_PRICE_GRAINS = {
    "neighborhood_year": ("neighborhood", "sale_year"),
    "neighborhood": ("neighborhood",),
    "year": ("sale_year",),
    "all": (),
}


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exploratory data profile and its chart data, and return the profile report."""
    with get_results_folder(spark, data_dir, "dataset_profile").publish() as version:
        return write_profile(houses(spark, data_dir), STANDARD_FEATURES, version)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the sales table, its feature matrix, and the training and test sets."""
    sales = houses(spark, data_dir)
    n_rows, n_labeled = sales.agg(F.count("*"), F.count(TARGET)).first()
    n_test = compute_test_size(n_labeled)
    n_features = len(STANDARD_FEATURES.raw)
    shapes = [
        ("input", n_rows, len(sales.columns)),
        ("features", n_rows, n_features),
        ("train", n_labeled - n_test, n_features),
        ("test", n_test, n_features),
    ]
    return create_local_dataframe(
        spark, shapes, "stage string, n_rows long, n_columns int"
    )


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five houses ordered by ID."""
    return profile.get_first_rows(nan_to_null(houses(spark, data_dir)), ["id"])


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's modeling role and count of non-missing values."""
    sales = houses(spark, data_dir)
    non_null_counts = profile.null_counts(sales).selectExpr(
        "column_name", "n_rows - n_missing AS n_values"
    )
    return selection.classify_columns(sales, HOUSE_RULES).join(
        non_null_counts, "column_name"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column."""
    return profile.null_counts(houses(spark, data_dir))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded count, min, max, mean, exact median and sample standard deviation of the sale price."""
    summary = profile.describe(houses(spark, data_dir), [TARGET], decimals=None)
    return summary.select("n", "min_value", "max_value", "mean", "median", "std")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column, to two decimals."""
    return profile.describe(houses(spark, data_dir), NUMERIC_COLUMNS)


def column_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each numeric column."""
    summary = summarize(houses(spark, data_dir), NUMERIC_COLUMNS)
    return summary.select(F.col("feature").alias("column_name"), "n", "median")


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each categorical column and the number of values tied for most frequent."""
    return profile.compute_modes(houses(spark, data_dir), TEXT_FEATURES)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the houses per category in each categorical column."""
    return profile.value_counts(houses(spark, data_dir), TEXT_FEATURES)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent values of each categorical column, flagging the five shown in the report."""
    return profile.top_categories(houses(spark, data_dir), TEXT_FEATURES)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric column with 30 equal-width bins."""
    return histograms.histogram(houses(spark, data_dir), NUMERIC_COLUMNS)


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of log-transformed sale prices with 30 equal-width bins."""
    return histograms.log_histogram(houses(spark, data_dir), TARGET)


def neighborhood_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale price statistics per neighborhood, including the exact median."""
    return profile.summarize_prices_by_segment(
        houses(spark, data_dir), "neighborhood", TARGET
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns, including the sale price."""
    return compute_correlations(houses(spark, data_dir), NUMERIC_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column in a single scan."""
    return sketches.approx_quartiles(houses(spark, data_dir), NUMERIC_COLUMNS)


def approx_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each text column."""
    return sketches.approx_distinct_counts(
        houses(spark, data_dir), (*TEXT_FEATURES, "remarks")
    )


def approx_frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories with a frequency of at least 0.5% in their column, without counting rare categories."""
    return sketches.frequent_categories(houses(spark, data_dir), TEXT_FEATURES)


def approx_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a price sketch per neighborhood and year, then roll up the stored sketches to each coarser grain."""
    sales = houses(spark, data_dir).withColumn("sale_year", F.year(SALE_DATE_COLUMN))
    price_sketches = sketches.build_price_sketches(
        sales, _PRICE_GRAINS["neighborhood_year"], TARGET
    )
    with get_results_folder(
        spark, data_dir, "approx_price_rollup"
    ).publish() as version:
        stored_sketches = (version / "summaries").write_table(price_sketches)
    return sketches.roll_up_price_sketches(stored_sketches, _PRICE_GRAINS)
