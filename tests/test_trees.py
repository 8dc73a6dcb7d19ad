"""Tests for tree ensembles and their explanations, using synthetic data with a known structure."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from pricewright import DataError, FeatureSpec, Holdout, Location, VersionedFolder
from pricewright.models import LINEAR_ONLY, BoostedTrees, RandomForest, explain, trees
from pricewright.models.base import load_model, save_model
from pricewright.plans.intervals import compute_prediction_intervals
from pricewright.plans.markets import compare_models_by_market
from pricewright.plans.training import load_published_models, tune_forest_depth
from tests.support import table, collect_tuples, values

FEATURES = ["strong", "weak", "constant"]
SMALL_FOREST = RandomForest(trees=30, max_depth=4)
SPEC = FeatureSpec(("strong",), ("weak",), "price")


@pytest.fixture(scope="module")
def steps(spark):
    """Return data whose price is a step function: `strong` adds 900 and `weak` adds 100."""
    return spark.range(600).selectExpr(
        "id",
        "double(id % 20) AS strong",
        "id DIV 20 % 3 AS weak",
        "0D AS constant",
        "1000 + IF(id % 20 >= 10, 900, 0) + IF(id DIV 20 % 3 = 1, 100, 0) AS price",
    )


@pytest.fixture(scope="module")
def forest(steps):
    return SMALL_FOREST.fit(steps, FEATURES, "price")


def prices(model, df):
    return dict(
        collect_tuples(model.predict(df, "prediction").select("id", "prediction"))
    )


def test_forest_has_configured_tree_count_and_fits_step_function(forest, steps):
    assert sum(forest.tree_counts) == 30
    assert prices(forest, steps) == pytest.approx(
        dict(collect_tuples(steps.select("id", "price")))
    )


def test_importances_match_explained_variance_ratios(forest):
    strong_var, weak_var = 900**2 / 4, 100**2 * 2 / 9
    expected = {
        "strong": strong_var / (strong_var + weak_var),
        "weak": weak_var / (strong_var + weak_var),
        "constant": 0.0,
    }
    assert forest.importances() == pytest.approx(expected, rel=0.05)
    assert sum(forest.importances().values()) == pytest.approx(1)


def test_forest_is_independent_of_partitioning(steps):
    noisy_df = steps.withColumn("price", F.col("price") + F.hash("id") % 300)
    baseline_model, repartitioned_model = (
        SMALL_FOREST.fit(df, FEATURES, "price")
        for df in (noisy_df, noisy_df.repartition(5))
    )
    assert prices(baseline_model, steps) == prices(repartitioned_model, steps)


def test_forest_save_load_round_trip(spark, forest, steps, tmp_path):
    model_location = Location(spark, str(tmp_path / "forest"))
    save_model(forest, model_location)
    assert prices(load_model(model_location), steps) == prices(forest, steps)
    assert load_model(model_location).importances() == forest.importances()


@pytest.mark.parametrize("n_rows", [1_000, 300_000])
def test_mllib_receives_all_rows_with_original_labels(spark, monkeypatch, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id", "0 AS code", "IF(id % 4 = 0, 100, 900) AS price"
    )
    captured = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        captured.extend(
            [
                dict(collect_tuples(train_df.groupBy("label").count())),
                train_df.groupBy(F.spark_partition_id()).count().collect(),
            ]
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    RandomForest(trees=1, max_depth=1).fit(df, ["code"], "price", "id")
    assert captured[0] == {100: n_rows // 4, 900: 3 * n_rows // 4}
    assert max(partition_size for _, partition_size in captured[1]) < 80_000


def test_forest_learns_price_of_rare_expensive_category(spark):
    df = spark.range(50_000).selectExpr(
        "id", "id % 1000 AS code", "IF(code = 481, 1000000, 100000) + id % 997 AS price"
    )
    forest = RandomForest(trees=5, max_depth=4).fit(df, ["code"], "price", "id")
    assert prices(forest, df.where("id IN (480, 481)")) == pytest.approx(
        {480: 100_000, 481: 1_000_000}, rel=0.05
    )


def test_boosting_stops_early_when_validation_error_stops_improving(steps):
    estimator = BoostedTrees(max_trees=8, max_depth=1)
    noise_df = steps.withColumn("price", F.hash("id") % 300)
    assert estimator.fit(steps, FEATURES, "price", "id").tree_counts == [8]
    assert estimator.fit(noise_df, FEATURES, "price", "id").tree_counts[0] <= 2


def test_partial_dependence_is_mean_prediction_with_one_feature_fixed(forest, steps):
    grids = {"strong": [3.0, 15.0], "weak": [1.0]}
    actual = {
        row[:2]: row[2:]
        for row in explain.partial_dependence(forest, steps, grids).collect()
    }
    assert actual == {
        (feature, grid_index): (
            600,
            pytest.approx(
                np.mean(
                    [*prices(forest, steps.withColumn(feature, F.lit(value))).values()]
                )
            ),
        )
        for feature, grid in grids.items()
        for grid_index, value in enumerate(grid)
    }


def test_constant_target_produces_forest_without_splits(steps):
    model = RandomForest(trees=3).fit(
        steps.withColumn("price", F.lit(7)), FEATURES, "price"
    )
    assert set(prices(model, steps).values()) == {7.0}
    assert set(model.importances().values()) == {0.0}


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 2.0), (2.0, None)], [(1.0, 2.0), (None, 3.0)]]
)
def test_fit_rejects_empty_input_or_null_values(spark, rows):
    with pytest.raises(DataError):
        SMALL_FOREST.fit(table(spark, "x double, y double", rows), ["x"], "y")


def test_contributions_sum_to_prediction_and_match_feature_effects(forest, steps):
    result_pdf = explain.compute_contributions(
        forest, steps, ["id", "strong", "weak"]
    ).toPandas()
    contributions = result_pdf.filter(like="_contribution")
    assert dict(zip(result_pdf.id, result_pdf.prediction)) == pytest.approx(
        prices(forest, steps)
    )
    assert np.allclose(
        result_pdf.base_price + contributions.sum(axis=1), result_pdf.prediction
    )
    assert np.allclose(
        result_pdf.strong_contribution,
        np.where(result_pdf.strong >= 10, 450, -450),
        atol=20,
    )
    assert np.allclose(
        result_pdf.weak_contribution,
        np.where(result_pdf.weak == 1, 200 / 3, -100 / 3),
        atol=5,
    )
    assert not result_pdf.constant_contribution.any()


def test_shuffled_features_are_a_global_random_permutation(spark):
    df = spark.range(35_000).selectExpr("id", "id AS x_scaled")
    shuffled_pdf = (
        explain.with_shuffled_features(df, FeatureSpec(("x",), ()), 35_000)
        .select("id", "shuffled.*")
        .toPandas()
    )
    assert sorted(shuffled_pdf.x_scaled) == list(range(35_000))
    assert abs(shuffled_pdf.id.corr(shuffled_pdf.x_scaled)) < 0.02


def test_top_importances_breaks_ties_by_name(spark):
    top_df = explain.top_importances(
        spark, {"b": 0.25, "c": 0.49995, "a": 0.25, "d": 0.00005}, k=3
    )
    assert collect_tuples(top_df) == [(1, "c", 0.5), (2, "a", 0.25), (3, "b", 0.25)]


def test_tuning_saves_shallowest_of_best_scoring_forests(spark, steps, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    trials_df = tune_forest_depth(
        Holdout.at_random(steps, SPEC), [5, 1, 3], output, RandomForest(trees=4)
    )
    assert sorted(collect_tuples(trials_df.select("max_depth", "is_chosen"))) == [
        (1, False),
        (3, True),
        (5, False),
    ]
    published = load_published_models(output)
    assert list(published.models) == ["Random Forest, depth 3"]
    assert values(published.price(steps).orderBy("id"), "prediction") == pytest.approx(
        values(steps, "price")
    )


def test_holdout_labels_do_not_leak_into_predictions_or_intervals(steps):
    holdout = Holdout.at_random(
        steps.withColumn("price", F.col("price") + F.hash("id") % 300), SPEC
    )
    modified_holdout = Holdout(
        holdout.preparation,
        holdout.rows.withColumn("price", F.expr("IF(is_test, 5, price)")),
    )
    baseline_df, modified_df = (
        compute_prediction_intervals(split, forest=RandomForest(4, 3)).drop("actual")
        for split in (holdout, modified_holdout)
    )
    assert sorted(collect_tuples(baseline_df)) == sorted(collect_tuples(modified_df))


def test_warns_when_intervals_cannot_be_calibrated(steps, caplog):
    assert (
        compute_prediction_intervals(
            Holdout.at_random(steps.where("id < 2"), SPEC), forest=RandomForest(2, 1)
        ).count()
        == 2
    )
    assert "too few training rows" in caplog.text


def test_job_count_does_not_scale_with_market_count(spark, steps, tmp_path):
    def count_jobs(n_markets):
        job_group = f"{n_markets} markets"
        spark.sparkContext.setJobGroup(job_group, job_group)
        zoned_df = steps.withColumn("zone", F.expr(f"string(id % {n_markets})"))
        compare_models_by_market(
            zoned_df,
            SPEC,
            "zone",
            VersionedFolder(spark, str(tmp_path)),
            LINEAR_ONLY,
            rows_above=5,
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(41) <= count_jobs(3) + 3


def test_fits_each_market_separately_and_reports_small_markets(spark, tmp_path):
    market_specs = {"": (21, 3), "a/b=c": (30, 50), "A/B=C": (20, 1), None: (40, 1)}
    rows = [
        (zone, area, area % 2, area * unit_price)
        for zone, (n_rows, unit_price) in market_specs.items()
        for area in range(1, n_rows + 1)
    ]
    rows = [(row_id, *row) for row_id, row in enumerate([*rows, ("A/B=C", 1, 1, None)])]
    sales_df = table(
        spark, "id long, zone string, strong int, weak int, price long", rows
    )
    output = VersionedFolder(spark, str(tmp_path))
    comparison_df = compare_models_by_market(
        sales_df, SPEC, "zone", output, LINEAR_ONLY, rows_above=20
    )
    assert sorted(collect_tuples(comparison_df.drop("model"))) == [
        ("", 16, 5, 0.0, True),
        ("a/b=c", 24, 6, 0.0, True),
    ]
    assert sorted(collect_tuples(output.read("markets"))) == [
        ("", 21, False),
        ("A/B=C", 20, True),
        ("a/b=c", 30, False),
    ]


def test_binning_computes_bins_and_row_count_in_single_scan(spark, steps):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    bins, _, n_rows = trees._bin_features(
        steps.mapInArrow(count_rows, steps.schema), FEATURES, "price", "id", 128, 1024
    )
    assert (n_rows, rows_read.value, bins.cuts["weak"]) == (600, 600, [1, 2])


@pytest.mark.parametrize(
    ("name", "gap"), [("strong", "double('NaN')"), ("weak", "NULL"), ("price", "NULL")]
)
def test_fit_error_reports_count_of_rows_with_missing_values(steps, name, gap):
    incomplete_df = steps.withColumn(name, F.expr(f"IF(id < 7, {gap}, {name})"))
    with pytest.raises(DataError, match="^7 training rows have missing values"):
        SMALL_FOREST.fit(incomplete_df, FEATURES, "price")
