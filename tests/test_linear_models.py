"""Tests for linear models, checked against NumPy reference fits and optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from pricewright import DataError, FeatureSpec, Location, PriceModels
from pricewright.models import (
    HuberRegression,
    LeastSquares,
    MllibRegressor,
    OnLogPrices,
)
from pricewright.models.linear import LinearProblem, forward_selection
from pricewright.operators.moments import compute_moments, compute_moments_by_group
from pricewright.plans.resampling import cross_validate
from pricewright.queries import linear
from pricewright.queries.warehouse import (
    NUMERIC_FEATURES,
    STANDARD_FEATURES,
    WIDE_FEATURES,
    houses,
)
from pricewright.queries.warehouse_sql import preparation
from tests.support import (
    NAN,
    fit_least_squares,
    sql,
    table,
    collect_tuples,
    values,
    add_intercept,
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_prepared_sales(data_dir):
    relation = sql(
        data_dir,
        f"WITH {preparation(spec=WIDE_FEATURES)} FROM prepared WHERE saleprice IS NOT NULL",
    )
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def huber_loss(residuals, threshold):
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= threshold,
        abs_error**2 / 2,
        threshold * (abs_error - threshold / 2),
    ).mean()


def min_huber_loss(design, target, threshold):
    residuals = np.zeros(len(target))
    for _ in range(3000):
        sqrt_weights = np.sqrt(threshold / np.maximum(np.abs(residuals), threshold))
        residuals = (
            target
            - design
            @ np.linalg.lstsq(
                design * sqrt_weights[:, None], target * sqrt_weights, rcond=None
            )[0]
        )
    return huber_loss(residuals, threshold)


def test_least_squares_recovers_exact_line_with_large_offset(spark):
    for offset in (0, 10**12):
        df = spark.range(20).selectExpr(f"id + {offset} AS x", "5 * id + 1 AS y")
        model = LeastSquares().fit(df, ["x"], "y")
        assert dict(model.terms) == pytest.approx(
            {"intercept": 1 - 5 * offset, "x": 5}, rel=1e-12
        )


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(30).selectExpr(
        "id AS x", "0.1D AS constant", "2 * id - 3 AS twice", "5 * id + 1 AS y"
    )
    moments = compute_moments(df, df.columns)
    assert LinearProblem.of(moments, ["x"], "y").has_unique_fit
    for features in (["x", "constant"], ["x", "twice"]):
        problem = LinearProblem.of(moments, features, "y")
        assert not problem.has_unique_fit
        assert values(
            problem.least_squares().predict(df, "fit"), "fit"
        ) == pytest.approx(values(df, "y"))


def test_grouped_moments_are_centered_on_group_means(spark):
    df = spark.range(40).selectExpr(
        "id % 2 AS side", "(id % 2 * 2 - 1) * 1e11 + id AS x"
    )
    for group_key, moments in compute_moments_by_group(df, ["x"], "side").items():
        assert moments.covariance[0, 0] == pytest.approx(
            np.arange(group_key, 40, 2).var(), rel=1e-12
        )


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 2.0), (2.0, None)], [(1.0, 2.0), (NAN, 3.0)]]
)
def test_fit_rejects_empty_input_and_missing_values(spark, rows):
    for regressor in (LeastSquares(), MllibRegressor(LinearRegression())):
        with pytest.raises(DataError):
            regressor.fit(table(spark, "x double, y double", rows), ["x"], "y")


def test_mllib_and_native_regressors_round_trip_through_save_and_load(
    spark, small_dir, tmp_path
):
    sales_df = houses(spark, small_dir)
    least_squares = LeastSquares()
    regressors = {
        "own": least_squares,
        "mllib": MllibRegressor(LinearRegression()),
        "log": OnLogPrices(least_squares),
    }
    fitted = PriceModels.fit(sales_df, STANDARD_FEATURES, regressors)
    fitted.save(Location(spark, str(tmp_path / "models")))
    loaded = PriceModels.load(Location(spark, str(tmp_path / "models")))

    predictions = {
        name: values(loaded.price(sales_df, name), "prediction") for name in regressors
    }
    assert predictions == {
        name: values(fitted.price(sales_df, name), "prediction") for name in regressors
    }
    assert predictions["own"] == pytest.approx(predictions["mllib"])


def test_fold_without_a_unique_fit_has_null_score(spark):
    spec = FeatureSpec(("x",), ("c",), "y")
    df = spark.range(50).selectExpr(
        "id", "IF(id % 5 = 0, id, NULL) AS x", "string(id % 3) AS c", "id + 9 AS y"
    )
    assert [
        fold
        for fold, rmsle in collect_tuples(
            cross_validate(df, spec).select("fold", "rmsle")
        )
        if rmsle is None
    ] == [0]
    assert collect_tuples(cross_validate(df.where("id % 5 = 0"), spec)) == [
        (0, 0, 10, None, None)
    ]


def test_lasso_path_satisfies_kkt_conditions(spark, data_dir):
    sales = load_prepared_sales(data_dir)
    terms = ["intercept", *FeatureSpec(NUMERIC_FEATURES, ()).prepared]
    design = add_intercept(sales[terms[1:]])
    path = linear.lasso_path(spark, data_dir).toPandas()
    for penalty, rows in path.groupby("penalty"):
        weights = rows.set_index("term").coefficient[terms].to_numpy()
        residuals = sales.saleprice.to_numpy() - design @ weights
        neg_gradient = design.T @ residuals / len(sales)
        slopes = weights[1:]
        assert neg_gradient[0] == pytest.approx(0, abs=1e-6)
        assert neg_gradient[1:][slopes != 0] == pytest.approx(
            penalty * np.sign(slopes[slopes != 0]), rel=1e-3
        )
        assert np.all(np.abs(neg_gradient[1:][slopes == 0]) <= penalty)
        assert set(rows.objective) == {rows.objective.iloc[0]}
        assert rows.objective.iloc[0] == pytest.approx(
            np.mean(residuals**2) / 2 + penalty * np.abs(slopes).sum()
        )
    assert path.objective.is_monotonic_increasing
    assert (path.coefficient == 0).any()


def test_lasso_distinguishes_nearly_collinear_features(spark):
    df = spark.range(200).selectExpr(
        "id / 50 + sin(id) / 5000 AS blurred", "id / 50 AS exact", "1000 * id AS y"
    )
    model, _ = LinearProblem.of(
        compute_moments(df, df.columns), ["blurred", "exact"], "y"
    ).lasso(1)
    assert model.coefficients == {
        "blurred": 0.0,
        "exact": pytest.approx(50_000 - 1 / (np.arange(200) / 50).var()),
    }


def test_robust_regression_minimizes_huber_loss(spark, data_dir):
    sales = load_prepared_sales(data_dir)
    design = add_intercept(sales[list(STANDARD_FEATURES.prepared)])
    prices = sales.saleprice.to_numpy()
    fit = linear.robust_regression(spark, data_dir).toPandas()
    actual_loss = huber_loss(prices - design @ fit.coefficient.to_numpy(), 50_000)
    assert (fit.n_rows[0], fit.mean_loss[0]) == (
        len(sales),
        pytest.approx(actual_loss, rel=1e-10),
    )
    assert actual_loss == pytest.approx(
        min_huber_loss(design, prices, 50_000), rel=1e-7
    )


@pytest.mark.parametrize(
    "wild_price", ["3 * id", "1e13"], ids=["perfect fit", "no row starts near the line"]
)
def test_huber_regression_converges_from_degenerate_initial_fits(spark, wild_price):
    df = spark.range(60).select(
        F.col("id").alias("x"),
        F.expr(f"IF(id % 20 = 7, {wild_price}, 3 * id)").alias("y"),
    )
    pdf = df.toPandas()
    expected = min_huber_loss(
        add_intercept(pdf[["x"]]), pdf.y.to_numpy(dtype=float), 2.0
    )
    assert HuberRegression(2.0).minimize(df, ["x"], "y").mean_loss == pytest.approx(
        expected, rel=1e-7
    )


def test_forward_selection_matches_refitting_every_candidate(spark, data_dir):
    sales = load_prepared_sales(data_dir)
    columns = dict(sorted(zip(WIDE_FEATURES.raw, WIDE_FEATURES.prepared)))

    def r2(features):
        predictors = sales[[columns[name] for name in features]]
        residuals = sales.saleprice - add_intercept(predictors) @ fit_least_squares(
            predictors, sales.saleprice
        )
        return 1 - np.mean(residuals**2) / sales.saleprice.var(ddof=0)

    selected = []
    for step in linear.forward_feature_selection(spark, data_dir).collect():
        best = max(
            (name for name in columns if name not in selected),
            key=lambda name: r2([*selected, name]),
        )
        gain = r2([*selected, best]) - r2(selected)
        selected.append(best)
        assert tuple(step) == (
            len(selected),
            best,
            pytest.approx(r2(selected)),
            pytest.approx(gain),
        )
        assert gain >= 0.001
    assert all(
        r2([*selected, name]) - r2(selected) < 0.001
        for name in columns
        if name not in selected
    )


def test_forward_selection_breaks_ties_by_order_and_selects_nothing_for_constant_target(
    spark,
):
    df = spark.range(20).selectExpr(
        "id * 0.3D AS a", "id AS b", "id * id AS y", "0.7D AS flat"
    )
    moments = compute_moments(df, df.columns)
    assert [step.feature for step in forward_selection(moments, ["a", "b"], "y")] == [
        "a"
    ]
    assert list(forward_selection(moments, ["a", "b"], "flat")) == []
