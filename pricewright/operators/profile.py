"""Descriptive statistics of a table before anything is filled. Each covers all its columns in the same scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column, array_literal
from pricewright.functions.numeric import round_half_even
from pricewright.operators.lookup import LookupTable
from pricewright.operators.quantiles import QUARTILES, sample_std, summarize
from pricewright.operators.ranking import top_k_per_group
from pricewright.operators.reshape import (
    create_local_dataframe,
    melt_categorical,
    nan_to_null,
)

# What stands in for the most frequent category of a column that has none.
UNKNOWN_CATEGORY = "Unknown"
# How much a report shows: rows in a preview, and leading categories in a table and in a chart.
PREVIEW_ROWS = 5
REPORTED_CATEGORIES = 5
CHARTED_CATEGORIES = 8

_SUMMARY_STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")


def get_first_rows(
    rows: DataFrame, order: Sequence[str], count: int = PREVIEW_ROWS
) -> DataFrame:
    """The first rows by the ``order`` columns, which are never null.

    They are found from those columns alone. The others are then read only where the filter cannot rule them out.
    """
    keys = list(map(column, order))
    first = rows.select(keys).orderBy(keys).take(count)
    for position, key in enumerate(keys):
        rows = rows.filter(key.isin([found[position] for found in first]))
    return rows.orderBy(keys).limit(count)


def null_counts(rows: DataFrame) -> DataFrame:
    """``(column_name, n_rows, n_missing, missing_share)`` for every column. NaN is missing; empty text is not."""
    counts = F.array(*(F.count(column(name)) for name in rows.columns))
    totals = nan_to_null(rows).agg(
        F.count("*").alias("n_rows"), counts.alias("present")
    )
    by_name = F.map_from_arrays(array_literal(rows.columns, "string"), "present")
    return totals.select(
        "n_rows", F.explode(by_name).alias("column_name", "n_present")
    ).selectExpr(
        "column_name",
        "n_rows",
        "n_rows - n_present AS n_missing",
        "try_divide(n_rows - n_present, n_rows) AS missing_share",
    )


def describe(
    rows: DataFrame, columns: Sequence[str], decimals: int | None = 2
) -> DataFrame:
    """Count, mean, sample standard deviation, extremes and exact quartiles of each numeric column.

    Figures are rounded half to even, unless ``decimals`` is ``None``. A column without values has ``n`` 0 and nulls.
    """
    _, described = count_and_describe(rows, columns)
    return described if decimals is None else round_summary_stats(described, decimals)


def count_and_describe(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[int, DataFrame]:
    """The number of rows, which the same scans yield, and the unrounded result of ``describe``."""
    summary = summarize(rows, columns, quantiles=QUARTILES)
    first = summary.first()
    if first is None:
        # A table without rows is described as one whose only row is all gaps.
        gaps = rows.sparkSession.range(1).select(
            *(F.lit(None).alias(name) for name in columns)
        )
        summary = summarize(gaps, columns, quantiles=QUARTILES)
    described = summary.withColumn("std", sample_std()).select(
        F.col("feature").alias("column_name"), "n", *_SUMMARY_STATISTICS
    )
    return first.n + first.n_missing if first else 0, described


def round_summary_stats(described: DataFrame, decimals: int = 2) -> DataFrame:
    return described.withColumns(
        {name: round_half_even(name, decimals) for name in _SUMMARY_STATISTICS}
    )


def value_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """``(*by, feature, category, n)`` for every non-null category of each column."""
    return (
        melt_categorical(rows, columns, by)
        .filter(F.col("category").isNotNull())
        .groupBy(*by, "feature", "category")
        .agg(F.count("*").alias("n"))
    )


def top_categories(
    rows: DataFrame, columns: Sequence[str], k: int = CHARTED_CATEGORIES
) -> DataFrame:
    """``(feature, place, category, n, in_report)`` for each column's ``k`` commonest values, ties in text order."""
    leaders = top_k_per_group(
        value_counts(rows, columns), ["feature"], [F.desc("n"), "category"], k
    )
    in_report = F.col("place") <= REPORTED_CATEGORIES
    return leaders.select(
        "feature", "place", "category", "n", in_report.alias("in_report")
    )


def compute_modes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature, mode_value, n, n_tied)``: each column's commonest value, the first in text order on a tie."""
    per_count = (
        value_counts(rows, columns)
        .groupBy("feature", "n")
        .agg(F.min("category").alias("mode_value"), F.count("*").alias("n_tied"))
    )
    fallbacks = create_local_dataframe(
        rows.sparkSession,
        [(name, 0, UNKNOWN_CATEGORY, 0) for name in columns],
        "feature string, n long, mode_value string, n_tied long",
    )
    best = F.max_by(F.struct("mode_value", "n", "n_tied"), "n").alias("best")
    return (
        per_count.unionByName(fallbacks)
        .groupBy("feature")
        .agg(best)
        .select("feature", "best.*")
    )


def summarize_prices_by_segment(
    rows: DataFrame, segment: str, target: str
) -> DataFrame:
    """The count, range, mean, exact median and sample deviation of the price in each segment, null included."""
    summary = summarize(rows, [target], by=[segment])
    extremes = {"min_price": F.col("min_value"), "max_price": F.col("max_value")}
    if summary.filter(F.greatest(*map(F.abs, extremes.values())) >= 2**53).isEmpty():
        summary = summary.withColumns(
            {
                name: value.cast(rows.schema[target].dataType)
                for name, value in extremes.items()
            }
        )
    else:
        # The summary works in doubles, which round whole numbers of this size.
        exact = rows.groupBy(column(segment)).agg(
            F.min(target).alias("min_price"), F.max(target).alias("max_price")
        )
        summary = LookupTable.of(exact).join(summary, [segment])
    return summary.select(
        column(segment),
        (F.col("n") + F.col("n_missing")).alias("n_houses"),
        F.col("n").alias("n_priced"),
        "min_price",
        "max_price",
        F.col("mean").alias("mean_price"),
        F.col("median").alias("median_price"),
        sample_std().alias("std_price"),
    )
