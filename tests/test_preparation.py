"""Tests for feature selection, imputation, scaling and encoding."""

import pytest
from pyspark.sql import functions as F

from pricewright import DataError, FeatureSpec, Location, Preparation, VersionedFolder
from pricewright.operators.encoding import CategoryEncoder, fill_with_modes
from pricewright.operators.lookup import BROADCAST_ROWS_SETTING
from pricewright.operators.scaling import Scaler
from pricewright.operators.selection import select_features
from pricewright.operators.validation import require_valid
from pricewright.plans.features import (
    preprocess_with_subset_stats,
    publish_feature_table,
)
from pricewright.queries.warehouse import STANDARD_FEATURES, houses
from tests.support import (
    NAN,
    get_executed_plan,
    settings,
    table,
    collect_tuples,
    values,
)


def make_dataset(spark, n_rows, n_columns, target="SalePrice"):
    names = [target, *(f"c{i}" for i in range(n_columns - 1))]
    return spark.range(n_rows).select([F.col("id").alias(name) for name in names])


def test_validation_accepts_minimum_size_dataset(spark):
    require_valid(make_dataset(spark, 1001, 11))


@pytest.mark.parametrize(
    ("shape", "rule"),
    [
        ((1000, 11), "enough_rows"),
        ((1001, 10), "enough_columns"),
        ((1001, 11, "saleprice"), "has_target"),
    ],
)
def test_validation_error_names_the_failed_rule(spark, shape, rule):
    with pytest.raises(DataError, match=rule):
        require_valid(make_dataset(spark, *shape))


def test_preferred_features_are_selected_first_only_when_their_type_matches(spark):
    schema = "Id long, a long, LotArea long, s string, GrLivArea string, RoofStyle string, SalePrice long"
    expected = FeatureSpec(("LotArea", "a"), ("RoofStyle", "s"), "SalePrice", "Id")
    assert select_features(table(spark, schema, [])) == expected


@pytest.mark.parametrize(
    "schema",
    [
        "Id string, a long, b decimal(9, 2), s string, flag boolean, SalePrice long",
        "a long, b long, s string, t string, SalePrice string",
    ],
)
def test_selection_rejects_too_few_features_or_string_target(spark, schema):
    with pytest.raises(DataError):
        select_features(table(spark, schema, []))


def test_nulls_are_imputed_with_untruncated_median_before_scaling(spark):
    df = table(spark, "x long", [1, 2, 3, 10, None])
    scaler = Scaler.fit(df, ["x"])
    assert collect_tuples(scaler.statistics(spark)) == [
        ("x", 1, 2.5, pytest.approx(3.7), pytest.approx(3.218695))
    ]
    assert collect_tuples(scaler.fill(df)) == [
        (1.0, 0),
        (2.0, 0),
        (3.0, 0),
        (10.0, 0),
        (2.5, 1),
    ]
    expected = [-0.838849, -0.528164, -0.217479, 1.957315, -0.372822]
    assert values(scaler.transform(df), "x_scaled") == pytest.approx(expected, abs=1e-6)


def test_constant_column_scales_to_exactly_zero(spark):
    df = table(spark, "x double", [0.1] * 7 + [NAN]).repartition(3)
    scaler = Scaler.fit(df, ["x"])
    assert values(scaler.statistics(spark), "scale") == [1.0]
    assert values(scaler.transform(df), "x_scaled") == [0.0] * 8


def test_all_missing_column_raises_error_naming_the_column(spark):
    with pytest.raises(DataError, match="basement"):
        Scaler.fit(
            table(spark, "area int, basement double", [(1, NAN), (2, None)]),
            ["area", "basement"],
        )


@pytest.mark.usefixtures("either_size")
def test_category_codes_follow_code_point_order(spark):
    codes = {"b": 5, "B": 3, "10": 1, "2": 2, "a": 4, "": 0, "Ｚ": 6, "🏡": 7}
    df = table(spark, "c string", [*codes, "a", "b", None])
    encoded_df = CategoryEncoder.fit(df, ["c"]).transform(df)
    assert dict(collect_tuples(encoded_df.select("c", "c_encoded"))) == codes | {
        None: codes["a"]
    }


def test_all_null_column_gets_one_placeholder_category(spark):
    df = table(spark, "c string", [None, None])
    encoder = CategoryEncoder.fit(df, ["c"])
    assert collect_tuples(fill_with_modes(df, ["c"])) == [("Unknown", 1)] * 2
    assert collect_tuples(encoder.code_table()) == [("c", "Unknown", 0, 1)]
    encoded_df = encoder.transform(table(spark, "c string", [None, "new"]))
    assert collect_tuples(encoded_df.select("c_encoded", "has_unseen")) == [
        (0, False),
        (0, True),
    ]


def test_high_cardinality_column_does_not_prevent_broadcasting_other_dictionaries(
    spark,
):
    df = spark.range(100).selectExpr("id AS many", "id % 2 AS few")
    with settings(
        spark, {BROADCAST_ROWS_SETTING: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plan = get_executed_plan(CategoryEncoder.fit(df, ["many", "few"]).transform(df))
    assert (
        plan.count("SortMergeJoin"),
        plan.partition("SortMergeJoin")[0].count("BroadcastHashJoin"),
    ) == (1, 1)


@pytest.mark.usefixtures("either_size")
def test_saved_preparation_reproduces_published_features_exactly(
    spark, odd_dir, tmp_path
):
    output = VersionedFolder(spark, str(tmp_path))
    published_df = publish_feature_table(
        houses(spark, odd_dir), STANDARD_FEATURES, output
    )
    recomputed_df = Preparation.load(output.current() / "preparation").transform(
        houses(spark, odd_dir)
    )
    assert sorted(collect_tuples(recomputed_df.select(published_df.columns))) == sorted(
        collect_tuples(output.read("features"))
    )


def test_feature_names_may_contain_special_characters_or_match_internal_columns(
    spark, tmp_path
):
    spec = FeatureSpec(("value", "Lot.area, `ft`"), ("feature", "category"))
    df = table(
        spark, "a int, b int, c string, d string", [(1, 8, "x", "q"), (3, 4, "y", "p")]
    ).toDF(*spec.raw)
    Preparation.fit(df, spec).save(Location(spark, str(tmp_path / "state")))
    prepared_rows = (
        Preparation.load(Location(spark, str(tmp_path / "state")))
        .transform(df)
        .collect()
    )
    assert [[row[name] for name in spec.prepared] for row in prepared_rows] == [
        [-1, 1, 0, 1],
        [1, -1, 1, 0],
    ]


def test_rows_outside_the_fit_subset_do_not_leak_into_statistics(spark):
    rows = [(True, 1, "b"), (True, 3, "c"), (False, 1000, "a"), (None, None, None)]
    df = table(spark, "early boolean, x int, c string", rows)
    prepared_df = preprocess_with_subset_stats(
        df, FeatureSpec(("x",), ("c",)), F.col("early")
    )
    assert collect_tuples(
        prepared_df.select("in_fit", "x_scaled", "c_encoded", "has_unseen")
    ) == [
        (True, -1.0, 0, False),
        (True, 1.0, 1, False),
        (False, 998.0, 0, True),
        (False, 0.0, 0, False),
    ]
