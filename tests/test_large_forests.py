"""Tests for the large-table forest trainer, which stores no per-row, per-tree state, against exhaustive split search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from pricewright import FeatureSpec, Holdout, VersionedFolder, run_price_models
from pricewright.models import (
    FOREST,
    LINEAR,
    LeastSquares,
    PriceModels,
    RandomForest,
    explain,
    tree_nodes,
    trees,
)
from pricewright.models.forest_growth import (
    ForestTrainer,
    _RowBlock,
    _NodeSpan,
    bootstrap_sample,
)
from pricewright.models.tree_nodes import Grid, LeafFinder, Tree, iter_leaves_by_tree
from pricewright.plans import markets, training
from pricewright.plans.intervals import compute_prediction_intervals
from pricewright.plans.markets import compare_models_by_market
from pricewright.plans.run_report import build_run_report
from pricewright.storage.location import checkpointed
from tests.support import (
    losing_the_executor,
    get_executed_plan,
    compute_rmsle,
    settings,
    collect_tuples,
)

FEATURES = ["area", "style", "constant"]
SPEC = FeatureSpec(("area",), ("style",), "price")
SMALL_FOREST = RandomForest(trees=4, max_depth=3)
BOTH_MODELS = {LINEAR: LeastSquares(), FOREST: SMALL_FOREST}


@pytest.fixture(scope="module", autouse=True)
def as_if_large():
    """Treat every table as large and fail on any MLlib forest fit. Yield the original size threshold."""
    with pytest.MonkeyPatch.context() as patch:
        original_limit = trees._MOST_MLLIB_DRAWS
        patch.setattr(trees, "_MOST_MLLIB_DRAWS", 0)
        patch.setattr(
            RandomForestRegressor,
            "fit",
            lambda *_: pytest.fail("MLlib keeps a draw per row and tree"),
        )
        yield original_limit


def make_step_price_df(spark, n_rows):
    """Build a DataFrame whose price is a step function of area (+900) and style (+100)."""
    return spark.range(n_rows).selectExpr(
        "id",
        "double(id % 20) AS area",
        "id DIV 20 % 3 AS style",
        "0D AS constant",
        "1000 + IF(area >= 10, 900, 0) + IF(style = 1, 100, 0) AS price",
    )


@pytest.fixture(scope="module")
def steps(spark):
    return make_step_price_df(spark, 6_000)


@pytest.fixture(scope="module")
def noisy(steps):
    return steps.selectExpr("id", *FEATURES, "price + hash(id) % 300 / 7 AS price")


@pytest.fixture(scope="module")
def forest(noisy):
    return SMALL_FOREST.fit(noisy, FEATURES, "price")


def prices(model, df):
    return dict(
        collect_tuples(model.predict(df, "prediction").select("id", "prediction"))
    )


def predict_with_exhaustive_tree(bins, labels, depth, min_leaf_rows):
    """Return each row's prediction from a reference tree built by exhaustive split search."""
    left_masks = (
        [column <= threshold for column in bins for threshold in np.unique(column)]
        if depth
        else []
    )
    left_masks = [
        left for left in left_masks if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    predictions = np.full(len(labels), labels.mean())
    if left_masks:
        best = min(
            left_masks,
            key=lambda left: sum(
                labels[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (best, ~best):
            predictions[mask] = predict_with_exhaustive_tree(
                bins[:, mask], labels[mask], depth - 1, min_leaf_rows
            )
    return predictions


def test_depth_tuning_on_large_table_trains_one_forest(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(trees, "_MOST_MLLIB_DRAWS", as_if_large)
    depths, grow = [], ForestTrainer.grow
    monkeypatch.setattr(
        ForestTrainer, "grow", lambda *args: depths.append(args[-1]) or grow(*args)
    )
    output = VersionedFolder(spark, str(tmp_path))
    tuning_df = training.tune_forest_depth(
        Holdout.at_random(make_step_price_df(spark, 300_000), SPEC), [5, 1, 3], output
    )
    assert depths == [5]
    assert sorted(collect_tuples(tuning_df.select("max_depth", "is_chosen"))) == [
        (1, False),
        (3, True),
        (5, False),
    ]
    assert (
        training.load_published_models(output)
        .price(make_step_price_df(spark, 60))
        .where("prediction != price")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "sizes", [(12, 5, 3), (12, 5, 300_000)], ids=["one span", "many spans"]
)
def test_each_tree_matches_exhaustive_search_on_its_bootstrap_sample(
    spark, monkeypatch, sizes
):
    binned_df = spark.range(140_000).selectExpr(
        "pmod(hash(id), 12) AS a",
        "pmod(hash(id, 1), 5) AS b",
        "id % 3 AS c",
        "a * a * (1 + b % 3) + 40 * c + hash(id, 2) % 999 / 7 AS label",
        "xxhash64(id) AS ticket",
    )
    trainer = ForestTrainer(sizes, min_leaf_rows=3_000, seed=7)
    with checkpointed(trainer.blocks(binned_df, 140_000)) as blocks_df:
        blocks = blocks_df.collect()
        fitted_trees = trainer.grow(blocks_df, 2, 5)
    bins = [
        np.frombuffer(block.bins, np.min_scalar_type(max(sizes))).reshape(-1, 3)
        for block in blocks
    ]
    rows = [
        np.column_stack([block_bins, np.frombuffer(block.prices)])
        for block_bins, block in zip(bins, blocks)
    ]
    assert sorted(map(tuple, np.vstack(rows).tolist())) == sorted(
        collect_tuples(binned_df.drop("ticket"))
    )
    for tree_index, tree in enumerate(fitted_trees):
        sample = []
        for block, block_rows in zip(blocks, rows):
            sampled, counts = bootstrap_sample(
                (7, tree_index, block.slice, block.block),
                np.ones(len(block_rows), bool),
            )
            sample.append(block_rows[sampled].repeat(counts, axis=0))
        *feature_bins, labels = np.vstack(sample).T
        feature_bins = np.array(feature_bins, np.int64)
        for depth, grid_cells in [(5, 100_000), (5, 8), (2, 1)]:
            monkeypatch.setattr(tree_nodes, "_MOST_GRID_CELLS", grid_cells)
            actual = tree.price[LeafFinder(tree.down_to(depth)).leaves(feature_bins)]
            assert np.allclose(
                actual,
                predict_with_exhaustive_tree(feature_bins, labels, depth, 3_000),
                rtol=1e-10,
            )


def make_random_tree(rng, depth):
    tree = Tree.root(0.0)
    for level in range(depth):
        nodes = np.array(tree.level(level))[: 1 + 2 * level]
        feature, last_left, split_stats = (
            rng.integers(limit, size=len(nodes)) for limit in (3, 20, 1_000)
        )
        splits = {"nodes": nodes, "feature": feature, "last_left": last_left}
        tree = tree.with_splits(
            splits | dict.fromkeys(("gain", "left_price", "right_price"), split_stats)
        )
    return tree


@pytest.mark.parametrize(
    ("grid_cells", "most_lookups"), [(100_000, 1), (200, 20), (1, 1)]
)
def test_shared_grid_lookups_match_tree_traversal(
    monkeypatch, grid_cells, most_lookups
):
    rng = np.random.default_rng(1)
    random_trees = [make_random_tree(rng, i % 7) for i in range(40)]
    bins = rng.integers(25, size=(3, 5_000))
    lookups, cells = [], Grid.cells
    monkeypatch.setattr(tree_nodes, "_MOST_GRID_CELLS", grid_cells)
    monkeypatch.setattr(
        Grid, "cells", lambda grid, rows: lookups.append(grid.size) or cells(grid, rows)
    )
    for tree, leaves in zip(
        random_trees,
        iter_leaves_by_tree(LeafFinder.sharing_grids(random_trees), bins),
        strict=True,
    ):
        assert (
            leaves.tolist()
            == tree.descend(bins, np.zeros(5_000, np.int64), tree.depth).tolist()
        )
    assert len(lookups) <= most_lookups and max(lookups) <= grid_cells


def test_aggregates_every_block_of_a_large_slice(spark):
    binned_df = spark.range(1_200_000).selectExpr(
        "id % 2 AS a", "double(id) AS label", "xxhash64(id) AS ticket"
    )
    trainer = ForestTrainer([2], min_leaf_rows=1, seed=7)
    with checkpointed(trainer.blocks(binned_df, 1_200_000)) as blocks_df:
        blocks, (tree,) = blocks_df.collect(), trainer.grow(blocks_df, 1, 0)
    sample = []
    for block in blocks:
        labels = np.frombuffer(block.prices)
        sampled, counts = bootstrap_sample(
            (7, 0, block.slice, block.block), np.ones(len(labels), bool)
        )
        sample.append(labels[sampled].repeat(counts))
    assert tree.price.tolist() == [np.concatenate(sample).mean()]


def test_bootstrap_counts_are_poisson_and_uncorrelated_across_trees():
    counts = np.zeros((2, 1_000_000))
    for tree_index, tree_counts in enumerate(counts):
        sampled, sample_counts = bootstrap_sample(
            (42, tree_index, 0, 0), np.ones(len(tree_counts), bool)
        )
        tree_counts[sampled] = sample_counts
    assert np.allclose(
        [counts.mean(), counts.var(), np.mean(counts == 0)],
        [1, 1, np.exp(-1)],
        atol=0.005,
    )
    assert abs(np.corrcoef(counts)[0, 1]) < 0.005


def test_forest_is_deterministic_under_repartitioning_and_executor_loss(
    spark, forest, noisy
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}):
        with losing_the_executor(spark, every_seconds=2):
            refitted = SMALL_FOREST.fit(noisy.repartition(5), FEATURES, "price")
    assert prices(refitted, noisy) == prices(forest, noisy)


def test_constant_prices_give_no_splits(steps):
    model = SMALL_FOREST.fit(
        steps.selectExpr(*FEATURES, "0.1D AS price"), FEATURES, "price"
    )
    assert [tree.price.tolist() for tree in model.trees] == [[pytest.approx(0.1)]] * 4
    assert set(model.importances().values()) == {0.0}


@pytest.fixture(scope="module")
def holdout(noisy):
    return Holdout.at_random(noisy, SPEC)


@pytest.fixture(scope="module")
def fitted(holdout):
    return holdout.fit(BOTH_MODELS)


def test_stronger_feature_has_higher_permutation_importance(holdout, fitted):
    area, style = explain.permutation_importance(
        fitted.models[FOREST], holdout.test, SPEC
    ).collect()
    assert area.n_test == 1_200
    assert area.increase > 0.3 > 0.05 > style.increase > 0.02 > area.base_rmsle


def test_contributions_sum_to_prediction_without_explode_or_join(forest, noisy):
    contributions_df = explain.compute_contributions(
        forest, noisy, ["id", "area", "style"]
    )
    assert "Generate" not in get_executed_plan(
        contributions_df
    ) and "Join" not in get_executed_plan(contributions_df)
    result = contributions_df.toPandas()
    assert dict(zip(result.id, result.prediction)) == pytest.approx(
        prices(forest, noisy)
    )
    assert np.allclose(
        result.base_price + result.filter(like="_contribution").sum(axis=1),
        result.prediction,
    )
    assert np.allclose(
        result.area_contribution, np.where(result.area >= 10, 450, -450), atol=20
    )
    assert np.allclose(
        result.style_contribution,
        np.where(result["style"] == 1, 200 / 3, -100 / 3),
        atol=5,
    )
    assert not result.constant_contribution.any()


def test_contributions_share_one_grid_lookup_across_trees(
    spark, forest, noisy, monkeypatch
):
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or broadcast(value),
    )
    predictions = dict(
        collect_tuples(
            explain.compute_contributions(forest, noisy, ["id"]).select(
                "id", "prediction"
            )
        )
    )
    finders, _ = payloads[0]
    assert len(finders) == 4 and len({finder.grid for finder in finders}) == 1
    assert predictions == prices(forest, noisy)


def test_partial_dependence_is_the_mean_prediction_over_all_rows(forest, noisy):
    actual = sorted(
        collect_tuples(explain.partial_dependence(forest, noisy, {"area": [3.0, 15.0]}))
    )
    means = [
        np.mean([*prices(forest, noisy.withColumn("area", F.lit(area))).values()])
        for area in (3.0, 15.0)
    ]
    assert actual == [
        ("area", step, 6_000, pytest.approx(mean)) for step, mean in enumerate(means)
    ]


def test_listings_outside_the_training_range_get_the_nearest_prices(spark, steps):
    listings_df = spark.sql(
        "FROM VALUES (1, -50D, 0L), (2, 1e9, 1L), (3, 12D, 77L) AS listings(id, area, style)"
    )
    predictions_df = PriceModels.fit(steps, SPEC, {FOREST: SMALL_FOREST}).price(
        listings_df
    )
    assert dict(collect_tuples(predictions_df.select("id", "prediction"))) == {
        1: 1000,
        2: 2000,
        3: 1900,
    }


def test_predicted_vs_actual_evaluates_the_forest_once_per_row(
    spark, holdout, fitted, tmp_path
):
    pairs_df = training.publish_predicted_vs_actual(
        holdout, fitted, VersionedFolder(spark, str(tmp_path))
    )
    assert get_executed_plan(pairs_df).count("mean_price(") == 1
    predictions_df = pairs_df.where(pairs_df.model == FOREST).select("id", "prediction")
    assert dict(collect_tuples(predictions_df)) == prices(
        fitted.models[FOREST], holdout.rows
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("run")
    # Synthetic sales data.
    sales = [(i, 1000 + i % 50, i % 3) for i in range(1500)]
    lines = [
        f"{n},{n % 7},{area},s{n % 2},n{zone},1,1,1,1,1,{area * (1 + zone % 2)}"
        for n, area, zone in sales
    ]
    header = "Id,LotArea,GrLivArea,Style,Neighborhood,p,q,r,s,t,SalePrice"
    (folder / "train.csv").write_text("\n".join([header, *lines]))
    return run_price_models(
        spark,
        [str(folder / "train.csv")],
        str(folder / "results"),
        regressors=BOTH_MODELS,
    )


def test_report_min_and_max_match_written_predictions(run):
    report_df = build_run_report(run, "train.csv").where(F.col("subject") == FOREST)
    metrics = dict(collect_tuples(report_df.select("item", "model_figure")))
    written = (
        (run.outputs / "predictions")
        .read_table()
        .where(F.col("model") == FOREST)
        .toPandas()
        .prediction
    )
    assert (metrics["min_prediction"], metrics["max_prediction"]) == (
        written.min(),
        written.max(),
    )
    assert 1000 <= written.min() < 1050 and 2000 < written.max() <= 2098


@pytest.mark.parametrize(("n_slices", "n_tasks"), [(4, 12), (7, 35), (13, 65)])
def test_last_task_wave_of_a_level_leaves_few_cores_idle(
    spark, monkeypatch, n_slices, n_tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    roots = [
        _NodeSpan(tree_index, 0, Tree.root(0.0), np.array([0]))
        for tree_index in range(100)
    ]
    scans = ForestTrainer([20, 3], min_leaf_rows=1, seed=7)._scans(
        spark.range(0), n_slices, roots
    )
    assert len(scans) * n_slices == n_tasks


def test_prediction_intervals_cover_80_percent_of_test_prices(holdout):
    test_pdf = (
        compute_prediction_intervals(holdout, forest=SMALL_FOREST)
        .where("is_test")
        .toPandas()
    )
    assert test_pdf.actual.between(
        test_pdf.price_low, test_pdf.price_high
    ).mean() == pytest.approx(0.8, abs=0.04)


def test_top_importances_rank_informative_features_first(spark):
    names = [f"x{i}" for i in range(14)]
    columns = [f"double(pmod(hash(id, '{name}'), 200)) AS {name}" for name in names]
    df = spark.range(6_000).selectExpr(
        *columns, "IF(x13 > 99, 900, 0) + IF(x5 > 99, 400, 0) AS price"
    )
    importances_df = explain.top_importances(
        spark, SMALL_FOREST.fit(df, names, "price").importances()
    )
    assert [row.feature for row in importances_df.take(2)] == ["x13", "x5"]


def test_packing_fourteen_features_into_two_sort_keys_preserves_bins_and_order(spark):
    sizes = [256, 144, 130, 1, 129, 114, 130, 18, 143, 19, 1024, 52, 2, 7]
    bin_exprs = [
        f"double(pmod(hash(id, {i}), {size})) AS x{i}" for i, size in enumerate(sizes)
    ]
    binned_df = spark.range(5_000).selectExpr(
        *bin_exprs, "double(id) AS label", "id DIV 5000 AS ticket"
    )
    blocks_df = ForestTrainer(sizes, min_leaf_rows=1, seed=7).blocks(binned_df, 5_000)
    assert get_executed_plan(blocks_df).count(" ASC ") == 4
    (block,) = blocks_df.collect()
    rows = np.column_stack(
        [
            np.frombuffer(block.bins, np.uint16).reshape(-1, 14),
            np.frombuffer(block.prices),
        ]
    )
    assert list(map(tuple, rows.tolist())) == sorted(
        collect_tuples(binned_df.drop("ticket"))
    )


def test_reloaded_forest_has_same_predictions_and_importances(
    spark, holdout, fitted, tmp_path
):
    output = VersionedFolder(spark, str(tmp_path))
    training.publish_models(fitted, output)
    reloaded = training.load_published_models(output).models[FOREST]
    assert prices(reloaded, holdout.rows) == prices(fitted.models[FOREST], holdout.rows)
    assert reloaded.importances() == fitted.models[FOREST].importances()


def test_importances_match_explained_variance_ratios(forest):
    area, style = 900**2 / 4, 100**2 * 2 / 9
    expected = {
        "area": area / (area + style),
        "style": style / (area + style),
        "constant": 0.0,
    }
    assert forest.importances() == pytest.approx(expected, rel=0.05)


def test_forest_is_published_when_it_is_the_best_model(
    spark, holdout, fitted, tmp_path
):
    output = VersionedFolder(spark, str(tmp_path))
    assert (
        training.publish_best_model(holdout, fitted, output)
        .where("place = 1")
        .first()
        .model
        == FOREST
    )
    assert training.load_published_models(output).models[FOREST].tree_counts == [4]


def test_reported_rmsle_matches_written_predictions(spark, holdout, fitted, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    is_forest = F.col("model") == FOREST
    metrics = (
        training.publish_evaluation(holdout, fitted, output).where(is_forest).first()
    )
    written = output.read("predictions").where(is_forest).toPandas()
    assert (metrics.n_test, metrics.rmsle) == (
        1_200,
        np.round(compute_rmsle(written.prediction, written.actual), 2),
    )


def test_run_writes_importances_when_forest_is_the_best_model(run):
    best = run.summary.where("place = 1").first()
    assert (best.model, best.top_feature) == (FOREST, "Neighborhood_encoded")
    assert (run.outputs / "importances").read_table().count() == 4


def test_trains_a_separate_forest_per_market(spark, steps, tmp_path):
    zoned_df = steps.selectExpr(
        "id",
        "area",
        "style",
        "string(id DIV 4000) AS zone",
        "price * (1 + id DIV 4000) AS price",
    )
    comparison_df = compare_models_by_market(
        zoned_df,
        SPEC,
        "zone",
        VersionedFolder(spark, str(tmp_path)),
        {FOREST: SMALL_FOREST},
    )
    assert sorted(collect_tuples(comparison_df.drop("model"))) == [
        ("0", 3200, 800, 0.0, True),
        ("1", 1600, 400, 0.0, True),
    ]


@pytest.mark.parametrize("grid_cells", [100_000, 1_500, 8])
def test_leaf_finder_returns_leaf_labels(monkeypatch, grid_cells):
    rng = np.random.default_rng(2)
    random_trees = [make_random_tree(rng, depth) for depth in range(13)]
    bins = rng.integers(25, size=(3, 5_000))
    monkeypatch.setattr(tree_nodes, "_MOST_GRID_CELLS", grid_cells)
    finders = LeafFinder.sharing_grids(
        random_trees, [tree.price for tree in random_trees]
    )
    for tree, actual in zip(
        random_trees, iter_leaves_by_tree(finders, bins), strict=True
    ):
        assert (
            actual.tolist()
            == tree.price[
                tree.descend(bins, np.zeros(5_000, np.int64), tree.depth)
            ].tolist()
        )


def make_dense_tree(rng, depth, split_probability):
    tree = Tree.root(0.0)
    for level in range(depth):
        nodes = np.array(tree.level(level))
        nodes = nodes[(rng.random(len(nodes)) < split_probability) | (level < 2)]
        feature, last_left, split_stats = (
            rng.integers(limit, size=len(nodes)) for limit in (5, 200, 1_000)
        )
        splits = {"nodes": nodes, "feature": feature, "last_left": last_left}
        tree = tree.with_splits(
            splits | dict.fromkeys(("gain", "left_price", "right_price"), split_stats)
        )
    return tree


@pytest.mark.parametrize(
    ("depth", "levels_walked"), [(9, set()), (10, set()), (12, {2})]
)
def test_leaf_lookup_skips_traversal_of_first_ten_levels(
    monkeypatch, depth, levels_walked
):
    rng = np.random.default_rng(3)
    dense_trees = [
        make_dense_tree(rng, depth, split_probability)
        for split_probability in (1, 0.9) * 5
    ]
    bins = rng.integers(256, size=(5, 20_000)).astype(np.uint8)
    expected = [
        tree.descend(bins, np.zeros(20_000, np.int64), depth).tolist()
        for tree in dense_trees
    ]
    finders = LeafFinder.sharing_grids(dense_trees)
    traversed = set()
    descend = Tree.descend
    monkeypatch.setattr(
        Tree, "descend", lambda *args: traversed.add(args[-1]) or descend(*args)
    )
    assert [
        leaves.tolist() for leaves in iter_leaves_by_tree(finders, bins)
    ] == expected
    assert traversed == levels_walked


def test_broadcast_finders_return_prices_instead_of_leaf_indices(
    spark, forest, noisy, monkeypatch
):
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or broadcast(value),
    )
    result = forest.bins.with_numbers(forest.predict(noisy, "prediction")).toPandas()
    bins = result[forest.bins.columns].to_numpy(np.int64).T
    roots = np.zeros(len(result), np.int64)
    tree_predictions = [
        tree.price[tree.descend(bins, roots, tree.depth)] for tree in forest.trees
    ]
    assert np.array_equal(
        list(iter_leaves_by_tree(payloads[0], bins)), tree_predictions
    )
    assert result.prediction.tolist() == (sum(tree_predictions) / 4).tolist()


def test_prediction_intervals_start_training_without_a_full_scan(
    spark, holdout, monkeypatch
):
    def interrupt_fit(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(RandomForest, "fit", interrupt_fit)
    df = spark.range(0, 1_000, 1, 10).selectExpr(
        "IF(id < 999, id, raise_error('the last row was read')) AS id"
    )
    with pytest.raises(InterruptedError):
        compute_prediction_intervals(
            Holdout(holdout.preparation, df.withColumn("is_test", F.lit(False)))
        )


def make_packed_batch(block_index, bins, labels):
    record = {
        "slice": 0,
        "block": block_index,
        "bins": bins.tobytes(),
        "prices": labels.tobytes(),
    }
    return pa.RecordBatch.from_pylist([record])


@pytest.mark.parametrize(
    ("sizes", "n_passes"),
    [((30, 7, 300, 5), 2), ((30, 7, 300), 2), ((900, 800, 3, 1), 3)],
)
def test_bundled_feature_histograms_match_per_feature_histograms(sizes, n_passes):
    rng = np.random.default_rng(4)
    bins = rng.integers(sizes, size=(9_000, len(sizes))).astype(np.uint16)
    labels = rng.random(9_000)
    trainer = ForestTrainer(sizes, min_leaf_rows=1, seed=7)
    root = _NodeSpan(0, 0, Tree.root(0.0), np.array([0]))
    assert len(trainer._bundles([root]).slots(bins.T)) == n_passes
    (actual,) = next(
        trainer._sum_slice([root], iter([make_packed_batch(0, bins, labels)]))
    ).to_pylist()
    sampled, counts = bootstrap_sample((7, 0, 0, 0), np.ones(9_000, bool))
    bin_counts, label_sums = (
        np.concatenate(
            [
                np.bincount(column, weights, size)
                for column, size in zip(bins[sampled].T, sizes)
            ]
        )
        for weights in (counts, counts * labels[sampled])
    )
    assert actual["used"] == np.packbits(bin_counts > 0).tobytes()
    assert (
        np.frombuffer(actual["draws"], np.int64).tolist()
        == bin_counts[bin_counts > 0].tolist()
    )
    assert np.allclose(
        np.frombuffer(actual["totals"]), label_sums[bin_counts > 0], rtol=1e-12
    )


def test_skewed_markets_are_partitioned_evenly_without_sampling_range_bounds(
    spark, monkeypatch
):
    monkeypatch.setattr(markets, "_ROWS_PER_TASK", 2_000)
    df = spark.range(10_000).selectExpr("id", "IF(id < 9000, 0, 1) AS market_no")
    partitioned_df = markets._range_partition_by_market(df, "id", [9_000, 1_000])
    assert "rangepartitioning" not in get_executed_plan(partitioned_df)
    result = partitioned_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result.id) == list(range(10_000))
    assert result.task.value_counts().tolist() == pytest.approx([2_000] * 5, rel=0.1)
    assert set(result.task[result.market_no == 1]) == {4}


def test_all_small_trees_process_a_block_before_the_next_is_read(monkeypatch):
    visits, sample = [], _RowBlock.sample
    monkeypatch.setattr(
        _RowBlock,
        "sample",
        lambda block, *args: visits.append(block.number) or sample(block, *args),
    )
    roots = [
        _NodeSpan(tree_index, 0, Tree.root(0.0), np.array([0]))
        for tree_index in range(2)
    ]
    blocks = (
        make_packed_batch(block_index, np.zeros((50, 1), np.uint8), np.ones(50))
        for block_index in range(3)
    )
    assert (
        len(list(ForestTrainer([2], min_leaf_rows=1, seed=7)._sum_slice(roots, blocks)))
        == 2
    )
    assert visits == [0, 0, 1, 1, 2, 2]


def make_reachable_tree(rng, sizes, depth):
    """Build a random tree whose splits fall within each node's bin range, so every node is reachable."""
    tree = Tree.root(0.0)
    for level in range(depth):
        nodes = np.array(tree.level(level))
        feature = rng.integers(len(sizes), size=len(nodes))
        low, stop = np.array(
            [tree.bin_ranges(*index_and_size) for index_and_size in enumerate(sizes)]
        )[feature, :, nodes].T
        splits = {
            "nodes": nodes,
            "feature": feature,
            "last_left": rng.integers(low, np.maximum(stop - 1, low + 1)),
        }
        splits |= {
            name: rng.random(len(nodes))
            for name in ("gain", "left_price", "right_price")
        }
        tree = tree.with_splits(
            {name: values[stop - low > 1] for name, values in splits.items()}
        )
    return tree


def assert_deep_levels_are_aggregated(sizes):
    rng = np.random.default_rng(5)
    random_trees = [make_reachable_tree(rng, sizes, depth) for depth in (9, 9, 5, 1, 0)]
    spans = [
        _NodeSpan(i, 0, tree, np.array(tree.level(tree.depth))[::2])
        for i, tree in enumerate(random_trees)
    ]
    bins = rng.integers(sizes, size=(30_000, len(sizes))).astype(np.uint16)
    labels = np.arange(30_000.0)
    batches = ForestTrainer(sizes, min_leaf_rows=1, seed=7)._sum_slice(
        spans, iter([make_packed_batch(0, bins, labels)])
    )
    for span, batch in zip(spans, batches, strict=True):
        histogram_rows = span.lines()[
            span.tree.descend(bins.T, np.zeros(30_000, np.int64), span.tree.depth)
        ].astype(np.int64)
        sampled, counts = bootstrap_sample(
            (7, span.tree_number, 0, 0), histogram_rows >= 0
        )
        slots = (
            histogram_rows[sampled, None] * sum(sizes)
            + np.cumsum([0, *sizes[:-1]])
            + bins[sampled]
        ).ravel()
        bin_counts, label_sums = (
            np.bincount(slots, weights.repeat(len(sizes)))
            for weights in (counts, counts * labels[sampled])
        )
        (actual,) = batch.to_pylist()
        assert np.array_equal(
            np.unpackbits(np.frombuffer(actual["used"], np.uint8)).nonzero(),
            bin_counts.nonzero(),
        )
        assert (
            np.frombuffer(actual["draws"], np.int64).tolist()
            == bin_counts[bin_counts > 0].tolist()
        )
        assert (
            np.frombuffer(actual["totals"]).tolist()
            == label_sums[bin_counts > 0].tolist()
        )


@pytest.mark.parametrize(
    "sizes", [(130, 100, 337, 52), (130, 100, 1024, 9), (700, 600)]
)
def test_deep_levels_with_few_features_are_aggregated_without_bitmask_traversal(
    monkeypatch, sizes
):
    monkeypatch.setattr(
        tree_nodes.BitmaskTraversal, "paths", lambda *_: pytest.fail("rows were sieved")
    )
    assert_deep_levels_are_aggregated(sizes)


@pytest.mark.parametrize("limit", ["STEPS", "LEAVES", "ENTRIES", "BYTES"])
def test_trees_exceeding_state_machine_limits_produce_the_same_histograms(
    monkeypatch, limit
):
    monkeypatch.setattr(tree_nodes, f"_MOST_CHAIN_{limit}", 1)
    monkeypatch.setattr(
        tree_nodes.LeafStateMachine,
        "leaves",
        lambda *_: pytest.fail("a chain exceeds its limits"),
    )
    assert_deep_levels_are_aggregated((130, 100, 337, 52))
