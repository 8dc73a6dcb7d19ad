"""Tests for model scoring, ranking, bootstrap confidence intervals, and promotion."""

import numpy as np
import pytest

from pricewright import FeatureSpec, PriceModels
from pricewright.operators.evaluation import rank_by_rmsle, score
from pricewright.operators.valuations import bootstrap_scores
from pricewright.plans.promotion import ModelRegistry, train_and_promote_best
from pricewright.queries.valuers import bootstrap_rmsle
from pricewright.queries.warehouse_sql import SCORED_PAIRS, log_error
from tests.support import NAN, sql, table, collect_tuples, values

PREDICTION_SCHEMA = "actual double, prediction double"
SPEC = FeatureSpec(("area",), ("style",), "price")


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(100, 110), (200, 190), (300, 330)], 0.082753),
        ([(100, -5), (200, 200)], 3.263383),
        ([(-1, -2)], 0.0),
    ],
)
def test_rmsle_clamps_negative_prices_to_zero(spark, pairs, expected):
    assert score(table(spark, PREDICTION_SCHEMA, pairs)).first().rmsle == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("pair", [(None, 100), (100, None), (100, NAN)])
def test_score_raises_on_missing_price(spark, pair):
    with pytest.raises(Exception, match="missing price"):
        score(table(spark, PREDICTION_SCHEMA, [(1, 1), pair])).collect()


def test_ties_in_rounded_rmsle_are_broken_by_seniority(spark):
    scores_df = table(
        spark, "seniority int, rmsle double", [(1, 0.204), (2, 0.196), (3, 0.194)]
    )
    assert collect_tuples(
        rank_by_rmsle(scores_df, "seniority").select("seniority", "place")
    ) == [(3, 1), (1, 2), (2, 3)]


def assert_matches_bootstrap_95_ci(row, squared_errors):
    rng = np.random.default_rng(0)
    resampled_rmsle = np.sqrt(
        [rng.choice(squared_errors, len(squared_errors)).mean() for _ in range(5000)]
    )
    assert (row.n_pairs, row.rmsle) == (
        len(squared_errors),
        pytest.approx(np.sqrt(squared_errors.mean())),
    )
    assert 0.005 < np.mean(resampled_rmsle < row.rmsle_low) < 0.06
    assert 0.94 < np.mean(resampled_rmsle < row.rmsle_high) < 0.995


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_bootstrap_intervals_match_row_level_resampling(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"SELECT valuer_id, list(pow({log_error('amount')}, 2) ORDER BY estimate_id) FROM {SCORED_PAIRS}"
    errors_by_valuer = dict(sql(data_dir, f"{query} GROUP BY valuer_id").fetchall())
    rows = bootstrap_rmsle(spark, data_dir).collect()
    assert {row.valuer_id for row in rows} == set(errors_by_valuer)
    for row in rows:
        assert_matches_bootstrap_95_ci(row, np.array(errors_by_valuer[row.valuer_id]))


def test_bootstrap_with_many_pairs_per_block_and_with_a_single_pair(spark):
    amounts = 1000 * np.exp(np.random.default_rng(1).standard_t(5, size=40_000) / 5)
    rows = [
        (estimate_id, 0, 1, amount) for estimate_id, amount in enumerate(amounts)
    ] + [(-1, 0, 2, 5.0)]
    estimates_df = table(
        spark, "estimate_id long, listing_id long, valuer_id long, amount double", rows
    )
    closings_df = table(spark, "listing_id long, saleprice long", [(0, 1000)])
    many_pairs_row, single_pair_row = sorted(
        bootstrap_scores(estimates_df, closings_df, blocks=2048).collect()
    )
    assert_matches_bootstrap_95_ci(
        many_pairs_row, (np.log1p(amounts) - np.log1p(1000)) ** 2
    )
    assert (
        single_pair_row.rmsle_low == single_pair_row.rmsle == single_pair_row.rmsle_high
    )


def make_sales_df(spark, price_per_sqft):
    return spark.range(1, 41).selectExpr(
        "id * 50 AS area",
        "string(id % 3) AS style",
        f"area * {price_per_sqft}D AS price",
    )


@pytest.mark.parametrize(("old_rate", "winner"), [(80, "new"), (99.9, "old")])
def test_model_is_promoted_only_if_rounded_rmsle_improves(
    spark, tmp_path, old_rate, winner
):
    registry = ModelRegistry(spark, str(tmp_path))
    test_df = make_sales_df(spark, 100)
    report_df = train_and_promote_best(
        registry,
        {"old": make_sales_df(spark, old_rate), "new": make_sales_df(spark, 100)},
        test_df,
        SPEC,
    )
    active_model, trial = ModelRegistry(spark, str(tmp_path)).active()
    assert values(report_df.filter("is_active"), "model") == [trial.model] == [winner]
    assert active_model.price(test_df).first().prediction == pytest.approx(
        50 * (100 if winner == "new" else old_rate)
    )


def test_active_model_is_compared_with_challengers_in_later_runs(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    test_df = make_sales_df(spark, 100)
    train_and_promote_best(registry, {"first": make_sales_df(spark, 90)}, test_df, SPEC)
    for name, rate, winner in (("worse", 70, "first"), ("better", 99, "better")):
        report_df = train_and_promote_best(
            registry, {name: make_sales_df(spark, rate)}, test_df, SPEC
        )
        assert dict(collect_tuples(report_df.select("model", "is_active"))) == {
            "first": winner == "first",
            name: winner == name,
        }
        assert registry.active()[1].model == winner


def test_first_model_is_active_when_test_set_is_empty(spark, tmp_path):
    train_dfs = {"old": make_sales_df(spark, 80), "new": make_sales_df(spark, 100)}
    report_df = train_and_promote_best(
        ModelRegistry(spark, str(tmp_path)), train_dfs, train_dfs["new"].limit(0), SPEC
    )
    assert collect_tuples(report_df) == [
        ("old", 40, 0, None, True),
        ("new", 40, 0, None, False),
    ]


def test_interrupted_save_leaves_previous_version_active(spark, tmp_path, monkeypatch):
    registry = ModelRegistry(spark, str(tmp_path))
    test_df = make_sales_df(spark, 100)
    train_and_promote_best(registry, {"old": make_sales_df(spark, 80)}, test_df, SPEC)

    def fail_after_partial_save(models, location):
        models.preparation.save(location / "preparation")
        raise OSError("power cut")

    monkeypatch.setattr(PriceModels, "save", fail_after_partial_save)
    with pytest.raises(OSError, match="power cut"):
        train_and_promote_best(registry, {"new": test_df}, test_df, SPEC)
    active_model, trial = registry.active()
    assert (trial.model, active_model.price(test_df).first().prediction) == (
        "old",
        pytest.approx(4000),
    )
