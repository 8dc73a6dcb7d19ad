"""Tests for the tree ensemble queries, checking holdout accuracy and values that can be recomputed exactly."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from pricewright.models import FOREST, LINEAR
from pricewright.queries import catalog, ensembles
from pricewright.queries.features_sql import PREPROCESS_FEATURES
from pricewright.queries.warehouse import STANDARD_FEATURES
from pricewright.queries.warehouse_sql import CLOSINGS, LATEST_EVENTS
from tests.support import fit_least_squares, compute_rmsle, sql, add_intercept

FEATURES = list(STANDARD_FEATURES.prepared)
STRONG = ["grlivarea_scaled", "neighborhood_encoded"]
WEAK = ["totalbsmtsf_scaled", "housestyle_encoded"]


def fetch_pandas_df(data_dir, query):
    relation = sql(data_dir, query)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    """Run the ensemble queries concurrently and return a completed future for each, keyed by name."""
    queries = {
        name: query
        for name, query in catalog().items()
        if query.__module__ == ensembles.__name__
    }
    with ThreadPoolExecutor(3) as pool:
        return {
            name: pool.submit(query, spark, medium_dir)
            for name, query in queries.items()
        }


@pytest.fixture(scope="module")
def sales(medium_dir):
    return (
        fetch_pandas_df(
            medium_dir, f"{PREPROCESS_FEATURES} WHERE saleprice IS NOT NULL"
        )
        .set_index("id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def pairs(results):
    """Return the ``predicted_vs_actual`` rows by model. Other queries retrain and must agree with these rows."""
    predictions = results["predicted_vs_actual"].result().toPandas()
    return {
        model: group.set_index("id").sort_index()
        for model, group in predictions.groupby("model")
    }


@pytest.fixture(scope="module")
def listing_prices(results):
    return (
        results["random_forest"]
        .result()
        .toPandas()
        .set_index("listing_id")
        .sort_index()
    )


def test_predictions_cover_all_priced_houses_and_report_test_set_metrics(pairs, sales):
    for predictions in pairs.values():
        test = predictions[predictions.is_test]
        assert predictions.actual.equals(sales.saleprice)
        assert predictions.is_test.equals(pairs[LINEAR].is_test)
        assert len(test) == math.ceil(len(sales) / 5)
        expected = (
            np.round(compute_rmsle(test.prediction, test.actual), 2),
            test.actual.min(),
            test.actual.max(),
        )
        assert set(
            zip(predictions.rmsle, predictions.min_actual, predictions.max_actual)
        ) == {expected}


def test_both_models_are_fitted_on_training_rows_only(pairs, sales):
    train = sales[~pairs[LINEAR].is_test]
    ols_predictions = add_intercept(sales[FEATURES]) @ fit_least_squares(
        train[FEATURES], train.saleprice
    )
    assert np.allclose(
        pairs[LINEAR].prediction, np.maximum(ols_predictions, 0), rtol=1e-9
    )
    assert (
        pairs[FOREST]
        .prediction.between(train.saleprice.min(), train.saleprice.max())
        .all()
    )
    assert pairs[FOREST].rmsle.max() <= 0.25 < pairs[LINEAR].rmsle.min()


def test_train_models(results, pairs):
    report = {row.model: row for row in results["train_models"].result().collect()}
    for order, model in enumerate((LINEAR, FOREST), start=1):
        train = pairs[model][~pairs[model].is_test]
        r2 = 1 - np.mean((train.prediction - train.actual) ** 2) / train.actual.var(
            ddof=0
        )
        expected = (
            order,
            len(train),
            4,
            train.actual.mean(),
            train.prediction.mean(),
            r2,
        )
        assert report[model][1:] == pytest.approx(expected)
    assert report[FOREST].mean_prediction == pytest.approx(
        report[FOREST].mean_actual, rel=0.01
    )
    assert report[FOREST].r2 > report[LINEAR].r2 + 0.15


def test_evaluate_models_and_best_model(results, pairs):
    report = {row.model: row for row in results["evaluate_models"].result().collect()}
    for model, predictions in pairs.items():
        prices = predictions.prediction[predictions.is_test]
        expected = (
            len(prices),
            predictions.rmsle.iloc[0],
            prices.min(),
            prices.max(),
            prices.mean(),
        )
        assert report[model][1:] == (*map(pytest.approx, expected), model == FOREST)
    assert [tuple(row) for row in results["best_model"].result().collect()] == [
        report[FOREST][:3]
    ]


def test_listing_predictions_approximate_closing_prices(medium_dir, listing_prices):
    latest_events = fetch_pandas_df(
        medium_dir, f"FROM {LATEST_EVENTS} ORDER BY listing_id"
    ).set_index("listing_id")
    closings = fetch_pandas_df(medium_dir, f"FROM {CLOSINGS} WHERE saleprice > 0").join(
        listing_prices, "listing_id", "inner"
    )
    assert listing_prices.event_id.equals(latest_events.event_id)
    assert compute_rmsle(closings.prediction, closings.saleprice) < 0.27


def test_base_price_and_feature_contributions_sum_to_prediction(
    results, listing_prices, sales
):
    explanations = (
        results["explain_forest_prices"]
        .result()
        .toPandas()
        .set_index("listing_id")
        .sort_index()
    )
    contributions = explanations[
        [f"{name}_contribution" for name in STANDARD_FEATURES.raw]
    ]
    assert np.allclose(
        explanations.base_price + contributions.sum(axis=1),
        listing_prices.prediction,
        rtol=1e-9,
    )
    assert np.allclose(explanations.prediction, listing_prices.prediction, rtol=1e-9)
    assert np.allclose(explanations.base_price, sales.saleprice.mean(), rtol=0.01)


def test_feature_importance(results):
    importances = (
        results["feature_importance"]
        .result()
        .toPandas()
        .set_index("feature")
        .importance
    )
    assert importances.sum() == pytest.approx(1)
    assert importances[STRONG].min() > 0.3
    assert importances[WEAK].between(0, 0.1).all()


def test_top_importances(results):
    top_features = results["top_importances"].result().toPandas()
    assert (top_features.place.tolist(), top_features.feature.nunique()) == (
        list(range(1, 11)),
        10,
    )
    assert top_features.feature[:2].tolist() == STRONG
    assert top_features.importance.is_monotonic_decreasing


def test_permutation_importance(results, pairs):
    test = pairs[FOREST][pairs[FOREST].is_test]
    importances = (
        results["permutation_importance"].result().toPandas().set_index("feature")
    )
    assert set(importances.n_test) == {len(test)}
    assert np.allclose(
        importances.base_rmsle, compute_rmsle(test.prediction, test.actual), rtol=1e-9
    )
    assert importances.increase[STRONG].min() > 0.15
    assert importances.increase[WEAK].abs().max() < 0.04


def test_partial_dependence(results, medium_dir, sales):
    dependence = (
        results["partial_dependence"]
        .result()
        .toPandas()
        .set_index(["feature", "decile"])
    )
    living_curve, basement_curve = (
        dependence.loc[name].mean_prediction / sales.saleprice.mean()
        for name in STANDARD_FEATURES.continuous
    )
    areas = fetch_pandas_df(medium_dir, "SELECT grlivarea FROM houses").grlivarea
    assert np.allclose(
        dependence.loc["grlivarea"].area, areas.quantile(np.arange(1, 10) / 10)
    )
    assert set(dependence.n) == {len(sales)}
    assert (
        (np.diff(living_curve) > 0).all()
        and 0.5 < living_curve[1] < 0.75
        and 1.25 < living_curve[9] < 1.55
    )
    assert (
        basement_curve.between(0.75, 1.2).all()
        and basement_curve[9] > basement_curve[1]
    )


def test_forest_tuning(results):
    trials = (
        results["forest_tuning"].result().toPandas().set_index("max_depth").sort_index()
    )
    assert trials.is_chosen.to_dict() == {4: False, 7: False, 10: True}
    assert 0.4 > trials.rmsle[4] > 0.3 > trials.rmsle[7] > trials.rmsle[10] > 0.17


def test_prediction_intervals_cover_80_percent_of_test_prices(results, pairs):
    intervals = (
        results["forest_price_intervals"]
        .result()
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    test = intervals[intervals.is_test]
    assert intervals.prediction.equals(pairs[FOREST].prediction)
    assert (intervals.price_low >= 0).all()
    assert intervals.prediction.between(intervals.price_low, intervals.price_high).all()
    assert test.actual.between(test.price_low, test.price_high).mean() == pytest.approx(
        0.8, abs=0.03
    )
    assert ((test.price_high - test.price_low) / test.prediction).median() < 0.6


def test_boosted_trees_predict_recent_sale_prices(results, medium_dir):
    recent_sales = fetch_pandas_df(
        medium_dir, "FROM houses WHERE saleprice IS NOT NULL AND year(saledate) >= 2024"
    )
    predictions = results["boosted_trees"].result().toPandas()
    assert dict(zip(predictions.id, predictions.actual)) == dict(
        zip(recent_sales.id, recent_sales.saleprice)
    )
    assert compute_rmsle(predictions.prediction, predictions.actual) < 0.27


def test_price_models_by_zoning(results, medium_dir):
    query = "SELECT zoning, count(saleprice) AS n FROM houses WHERE zoning IS NOT NULL GROUP BY ALL HAVING n > 1000"
    zone_counts = dict(sql(medium_dir, query).fetchall())
    rows = results["price_models_by_zoning"].result().collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (zone, model) for zone in zone_counts for model in (LINEAR, FOREST)
    )
    for row in rows:
        assert (row.n_train + row.n_test, row.n_test) == (
            zone_counts[row.zoning],
            math.ceil(zone_counts[row.zoning] / 5),
        )
        assert row.is_best == (row.model == FOREST) == (row.rmsle < 0.32)
