"""Tests for descriptive statistics edge cases and the published data profile."""

import numpy as np
import pytest

from pricewright import FeatureSpec, VersionedFolder
from pricewright.operators import profile
from pricewright.operators.drift import drift_by_period
from pricewright.operators.histograms import histogram, log_histogram
from pricewright.operators.moments import compute_correlations
from pricewright.plans.profile_report import write_profile
from pricewright.queries import profiling
from pricewright.queries.warehouse import STANDARD_FEATURES, houses
from tests.support import NAN, assert_same_rows, table, collect_tuples, values


def test_describe_interpolates_quartiles_and_ignores_missing_values(spark):
    rows = [
        (1, 1.0, None),
        (2, 2.0, None),
        (3, NAN, None),
        (10, None, None),
        (None, None, None),
    ]
    assert sorted(
        collect_tuples(
            profile.describe(
                table(spark, "a long, b double, c int", rows), ["a", "b", "c"]
            )
        )
    ) == [
        ("a", 4, 4.0, 4.08, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("b", 2, 1.5, 0.71, 1.0, 1.25, 1.5, 1.75, 2.0),
        ("c", 0, *[None] * 7),
    ]


def test_empty_table_returns_one_row_per_column(spark):
    empty_df = table(spark, "x double, y double, c string", [])
    assert collect_tuples(profile.null_counts(empty_df)) == [
        (name, 0, 0, None) for name in "xyc"
    ]
    assert collect_tuples(profile.describe(empty_df, ["x"])) == [("x", 0, *[None] * 7)]
    assert collect_tuples(profile.compute_modes(empty_df, ["c"])) == [
        ("c", "Unknown", 0, 0)
    ]
    assert collect_tuples(compute_correlations(empty_df, ["y", "x"])) == [
        ("x", "y", 0, None)
    ]
    assert (
        histogram(empty_df, ["x"]).collect()
        == log_histogram(empty_df, "x").collect()
        == []
    )


def test_mode_ignores_nulls_and_breaks_ties_by_sort_order(spark):
    df = table(spark, "c string", ["b", "a", "b", "a", "c", None, None, None])
    assert collect_tuples(profile.compute_modes(df, ["c"])) == [("c", "a", 2, 2)]


def test_last_bin_includes_upper_bound(spark):
    counts = values(
        histogram(table(spark, "x int", list(range(31))), ["x"]).orderBy("bin_no"), "n"
    )
    assert counts == [1] * 29 + [2]


def test_constant_column_falls_in_middle_bin(spark):
    bins = (
        histogram(table(spark, "x double", [5.0, 5.0, 5.0]), ["x"])
        .orderBy("bin_no")
        .collect()
    )
    assert (bins[0].lo, bins[-1].hi) == (4.5, 5.5)
    assert [row.n for row in bins] == [0] * 15 + [3] + [0] * 14


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [
        (1.0, 0.1, None),
        (2.0, 0.1, 5.0),
        (4.0, 0.1, 1.0),
        (None, 9.0, 2.0),
        (7.0, NAN, 3.0),
    ]
    assert_same_rows(
        collect_tuples(
            compute_correlations(
                table(spark, "a double, b double, c double", rows), ["a", "b", "c"]
            )
        ),
        [
            ("a", "b", 3, None),
            ("a", "c", 3, float(np.corrcoef([2, 4, 7], [5, 1, 3])[0, 1])),
            ("b", "c", 3, float(np.corrcoef([0.1, 0.1, 9], [5, 1, 2])[0, 1])),
        ],
    )


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    train_df = table(spark, "x double, c string", [(1.0, "a"), (None, None)])
    events_df = table(
        spark,
        "month int, x double, c string",
        [(1, 1.0, None), (1, NAN, "a"), (2, 99.0, "A")],
    )
    assert sorted(
        collect_tuples(
            drift_by_period(train_df, events_df, FeatureSpec(("x",), ("c",)), "month")
        )
    ) == [
        (1, "c", 2, 0.0, 0.5),
        (1, "x", 2, 0.0, 0.5),
        (2, "c", 1, 1.0, 0.0),
        (2, "x", 1, 1.0, 0.0),
    ]


def test_column_roles_are_inferred_from_data_types(spark, odd_dir):
    by_column = {
        row.column_name: row
        for row in profiling.classify_columns(spark, odd_dir).collect()
    }
    roles = [
        by_column[name].column_role
        for name in ("id", "saleprice", "quality", "street", "centralair", "saledate")
    ]
    assert roles == ["id", "target", "continuous", "categorical", "ignored", "ignored"]
    assert (
        len(by_column),
        by_column["id"].n_values,
        by_column["poolgrade"].n_values,
    ) == (23, 1240, 0)


def test_republishing_profile_replaces_report_and_chart_data(spark, odd_dir, tmp_path):
    results = VersionedFolder(spark, str(tmp_path / "not" / "there" / "yet"))
    sales_df = houses(spark, odd_dir).filter("id >= 0 AND saleprice >= 0")
    for df in (houses(spark, odd_dir), sales_df):
        with results.publish() as version:
            write_profile(df, STANDARD_FEATURES, version)

    n_rows = sales_df.count()
    assert results.read("report").filter(
        "statistic = 'rows'"
    ).first().figure == pytest.approx(n_rows)
    assert values(results.read("head"), "id") == sorted(values(sales_df, "id"))[:5]
    assert results.read("histograms").count() == 4 * 30
    assert (
        sum(
            values(
                results.read("histograms").filter("column_name = 'log(1 + saleprice)'"),
                "n",
            )
        )
        == n_rows
    )
    assert (
        results.read("top_categories").filter("feature = 'neighborhood'").count() == 8
    )
