"""Data profiling report for review before modelling, including the data for its charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.binning import EqualWidthBins
from pricewright.operators.histograms import count_in_bins, log1p_or_null
from pricewright.operators.profile import (
    count_and_describe,
    get_first_rows,
    round_summary_stats,
    top_categories,
)
from pricewright.operators.reshape import create_local_dataframe
from pricewright.session import run_in_parallel
from pricewright.spec import FeatureSpec
from pricewright.storage.location import Location

# Map each statistic in the report to its source column in the ``describe`` output.
_TARGET_STATISTICS = {
    "min": "min_value",
    "max": "max_value",
    "mean": "mean",
    "median": "median",
    "std": "std",
}
_FEATURE_STATISTICS = {"count": "n", "q1": "q1", "q3": "q3", **_TARGET_STATISTICS}


def write_profile(
    df: DataFrame, spec: FeatureSpec, folder: Location, order_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``report``, ``head``, ``histograms`` and ``top_categories``, and return the report.

    The report has ``(subject, statistic, category, figure)`` and covers the table's shape, summary statistics for the
    target and continuous features, and the most frequent categories. The histograms also include the log-transformed
    target. ``order_cols`` lists metadata columns that order the rows instead of the key and are not profiled.
    """
    spark = df.sparkSession
    numeric_cols = [*spec.continuous, spec.target]
    log_target = f"log(1 + {spec.target})"
    with_log_df = df.withColumn(log_target, log1p_or_null(spec.target))

    def describe_and_write_histograms() -> tuple[int, DataFrame]:
        n_rows, unrounded_df = count_and_describe(
            with_log_df, [*numeric_cols, log_target]
        )
        ranges = (
            unrounded_df.filter("n > 0")
            .select("column_name", "min_value", "max_value")
            .collect()
        )
        bins = {
            name: EqualWidthBins.spanning(min_value, max_value)
            for name, min_value, max_value in ranges
        }
        (folder / "histograms").write_table(
            count_in_bins(with_log_df, bins).coalesce(1)
        )
        return n_rows, round_summary_stats(unrounded_df)

    (n_rows, stats_df), top_categories_df, _ = run_in_parallel(
        spark,
        [
            describe_and_write_histograms,
            lambda: (folder / "top_categories").write_table(
                top_categories(df, spec.categorical)
            ),
            lambda: (folder / "head").write_table(
                get_first_rows(df, order_cols or [spec.key]).drop(*order_cols)
            ),
        ],
    )
    shape_df = create_local_dataframe(
        spark,
        [
            ("table", "rows", None, n_rows),
            ("table", "columns", None, len(df.columns) - len(order_cols)),
        ],
        "subject string, statistic string, category string, figure double",
    )
    report_df = (
        shape_df.union(_unpivot_statistics(stats_df, [spec.target], _TARGET_STATISTICS))
        .union(_unpivot_statistics(stats_df, spec.continuous, _FEATURE_STATISTICS))
        .union(
            top_categories_df.filter("in_report").selectExpr(
                "feature", "'top' || place", "category", "double(n)"
            )
        )
    )
    return (folder / "report").write_table(report_df.coalesce(1))


def _unpivot_statistics(
    stats_df: DataFrame, columns: Sequence[str], statistics: Mapping[str, str]
) -> DataFrame:
    value_cols = [
        F.col(source).cast("double").alias(name) for name, source in statistics.items()
    ]
    filtered_df = stats_df.filter(F.col("column_name").isin(*columns))
    return filtered_df.unpivot("column_name", value_cols, "statistic", "figure").select(
        "column_name", "statistic", F.lit(None), "figure"
    )
