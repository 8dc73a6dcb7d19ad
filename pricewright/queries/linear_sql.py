"""DuckDB SQL equivalents of the least-squares queries."""

from itertools import combinations, product

from pricewright.queries.features_sql import IMPUTE_MEDIAN
from pricewright.queries.warehouse import (
    AREA_FEATURES,
    CATEGORICAL_FEATURES,
    LISTING_FEATURES,
    STANDARD_FEATURES,
)
from pricewright.queries.warehouse_sql import (
    LATEST_EVENTS,
    clamped,
    least_squares,
    log_error,
    melt_sql,
    number,
    preparation,
    rmsle,
    round_sql,
    text,
)

_TRAIN_FILTER = "saleprice IS NOT NULL AND year(saledate) < 2024"
_TEST_FILTER = "saleprice IS NOT NULL AND year(saledate) >= 2024"
_FULL_MODEL_CTES = f"{preparation()}, {least_squares()}"
_HOLDOUT_MODEL_CTES = f"""
    {preparation()}, {least_squares(trains=_TRAIN_FILTER)}, tested AS (SELECT * FROM predicted WHERE {_TEST_FILTER})
"""
_FEATURE_SETS = " UNION ALL ".join(
    f"""SELECT {fit_id} AS fit, '{a}' AS continuous_1, '{b}' AS continuous_2, '{c}' AS categorical_1,
               '{d}' AS categorical_2, {a}_scaled AS x0, {b}_scaled AS x1, {c}_encoded AS x2, {d}_encoded AS x3,
               saleprice, saledate
        FROM prepared"""
    for fit_id, ((a, b), (c, d)) in enumerate(
        product(combinations(AREA_FEATURES, 2), combinations(CATEGORICAL_FEATURES, 2))
    )
)

AREAS_NOT_COLLINEAR = """(
    min(grlivarea) < max(grlivarea) AND min(totalbsmtsf) < max(totalbsmtsf)
    AND pow(corr(grlivarea, totalbsmtsf), 2) <= 0.999999
)"""


def event_predictions_sql(events: str) -> str:
    """Build CTEs ending in ``priced``: the events with predictions from a linear model fitted on all labeled houses."""
    return f"""
        {preparation(applied=f"SELECT 0 AS fit, * FROM (FROM houses UNION ALL BY NAME FROM {events})")},
        {least_squares()},
        priced AS (SELECT * FROM predicted WHERE event_id IS NOT NULL)
    """


def _refit_and_score_sql(folds_sql: str) -> str:
    """Build a subquery that evaluates each fold, fitting the preprocessing and model on its training rows only.

    ``folds_sql`` must provide the ``fit`` (fold ID) and ``is_test`` columns.
    """
    return f"""(
        WITH tagged AS ({folds_sql}),
        {preparation("SELECT * FROM tagged WHERE NOT is_test", "SELECT * FROM tagged")},
        {least_squares(trains="NOT is_test")}
        SELECT fit::INT AS fit, coalesce(any_value(n_train), 0) AS n_train, count(*) AS n_test,
               {rmsle("prediction")} AS rmsle, avg({log_error("prediction")}) AS bias
        FROM predicted WHERE is_test GROUP BY fit
    )"""


def _price_levels_sql(segment_expr: str, alias: str) -> str:
    return f"""
        WITH sales AS (
            SELECT {segment_expr} AS segment, grlivarea AS a, {number("totalbsmtsf")} AS b, ln(saleprice) AS y
            FROM houses WHERE saleprice > 0 AND segment IS NOT NULL AND a + b IS NOT NULL
        ),
        centered AS (
            SELECT 0 AS fit, segment, a - avg(a) OVER () AS a, b - avg(b) OVER () AS b, y - avg(y) OVER () AS y,
                   a - avg(a) OVER own AS own_a, b - avg(b) OVER own AS own_b, y - avg(y) OVER own AS own_y
            FROM sales WINDOW own AS (PARTITION BY segment)
        ),
        {least_squares("centered", "true", ("own_a", "own_b"), "own_y")}
        SELECT segment AS {alias}, count(*) AS n, exp(avg(y)) AS raw_level,
               exp(avg(y - slope_0 * a - slope_1 * b)) AS adjusted_level
        FROM predicted GROUP BY segment
    """


_CV_FOLDS = """
    SELECT *, fit = (id % 5 + 5) % 5 AS is_test
    FROM (SELECT *, unnest(range(5)) AS fit FROM houses WHERE saleprice IS NOT NULL)
"""
_BACKTEST_FOLDS = """
    WITH sales AS (SELECT *, year(saledate) AS sold FROM houses WHERE saleprice IS NOT NULL AND saledate IS NOT NULL)
    SELECT *, sold = fit AS is_test
    FROM sales JOIN (SELECT DISTINCT sold AS fit FROM sales WHERE sold > (SELECT min(sold) FROM sales)) ON sold <= fit
"""

LINEAR_REGRESSION = f"""
    WITH {_FULL_MODEL_CTES}
    SELECT unnest({["intercept", *STANDARD_FEATURES.prepared]}) AS term,
           unnest([intercept, slope_0, slope_1, slope_2, slope_3]) AS coefficient, n_train AS n_rows
    FROM model
"""

FEATURE_SET_SEARCH = f"""
    WITH {preparation(spec=LISTING_FEATURES)},
    choices AS ({_FEATURE_SETS}),
    {least_squares("choices", _TRAIN_FILTER, ("x0", "x1", "x2", "x3"))},
    scores AS (
        SELECT fit, continuous_1, continuous_2, categorical_1, categorical_2, count(*) AS n_test,
               {rmsle("prediction")} AS rmsle
        FROM predicted WHERE {_TEST_FILTER} GROUP BY ALL
    )
    SELECT * EXCLUDE (fit), row_number() OVER (ORDER BY {round_sql("rmsle")}, fit)::INT AS place FROM scores
"""

NEIGHBORHOOD_MODELS = f"""
    WITH sales AS (
        SELECT neighborhood AS fit, filled.grlivarea, filled.totalbsmtsf, saleprice
        FROM houses JOIN ({IMPUTE_MEDIAN}) AS filled USING (id)
        WHERE neighborhood IS NOT NULL AND saleprice IS NOT NULL
    ),
    solvable AS (SELECT fit FROM sales GROUP BY fit HAVING count(*) >= 30 AND {AREAS_NOT_COLLINEAR}),
    {least_squares("sales", "fit IN (FROM solvable)", AREA_FEATURES[:2])}
    SELECT fit AS neighborhood, count(*) AS n, intercept, slope_0 AS per_living_sqft, slope_1 AS per_basement_sqft,
           {rmsle("prediction")} AS rmsle
    FROM predicted GROUP BY ALL
"""

NEIGHBORHOOD_PRICE_LEVELS = _price_levels_sql("neighborhood", "neighborhood")

QUARTERLY_PRICE_INDEX = _price_levels_sql(
    "date_trunc('quarter', saledate)::DATE", "quarter_start"
)

LOG_PRICE_REGRESSION = f"""
    WITH {preparation()},
    both_scales AS (
        SELECT * REPLACE ('raw' AS fit), saleprice::DOUBLE AS label FROM prepared
        UNION ALL SELECT * REPLACE ('log' AS fit), ln(1 + {clamped("saleprice")}) FROM prepared
    ),
    {least_squares("both_scales", _TRAIN_FILTER, target="label")},
    prices AS (SELECT *, CASE WHEN fit = 'log' THEN exp(prediction) - 1 ELSE prediction END AS price FROM predicted)
    SELECT fit AS target_scale, n_train, count(*) AS n_test, {rmsle("price")} AS rmsle, avg(price) AS mean_prediction
    FROM prices WHERE {_TEST_FILTER} GROUP BY ALL
"""

CROSS_VALIDATE_LINEAR = (
    f"SELECT fit AS fold, n_train, n_test, rmsle FROM {_refit_and_score_sql(_CV_FOLDS)}"
)

YEARLY_BACKTEST = f"SELECT fit AS sale_year, n_train, n_test, rmsle, bias FROM {_refit_and_score_sql(_BACKTEST_FOLDS)}"

SCORE_LISTINGS = f"""
    WITH {event_predictions_sql(LATEST_EVENTS)}
    SELECT listing_id, event_id, prediction, fitted_value < 0 AS was_clamped, has_unseen FROM priced
"""

PREDICT = (
    f"WITH {_HOLDOUT_MODEL_CTES} SELECT id, saleprice AS actual, prediction FROM tested"
)

RMSLE = f"""
    SELECT *, {round_sql("rmsle_exact")} AS rmsle
    FROM (SELECT count(*) AS n_test, {rmsle("prediction", "actual")} AS rmsle_exact FROM ({PREDICT}))
"""

ERROR_BY_SEGMENT = f"""
    WITH {_HOLDOUT_MODEL_CTES}
    SELECT feature, value AS category, count(*) AS n, {rmsle("prediction")} AS rmsle,
           avg({log_error("prediction")}) AS bias
    FROM {melt_sql("tested", CATEGORICAL_FEATURES, text, "prediction, saleprice")} GROUP BY feature, value
"""

PREDICTED_VS_ACTUAL_GRID = f"""
    WITH {_FULL_MODEL_CTES}
    SELECT {clamped("saleprice")} // 25000 * 25000 AS actual_from,
           floor(prediction / 25000)::BIGINT * 25000 AS predicted_from,
           count(*) AS n, avg(prediction - {clamped("saleprice")}) AS mean_error
    FROM predicted WHERE saleprice IS NOT NULL GROUP BY ALL
"""

LARGEST_ERRORS = f"""
    WITH {_FULL_MODEL_CTES},
    errors AS (SELECT *, {log_error("prediction")} AS log_error FROM predicted)
    SELECT id, neighborhood,
           row_number() OVER (PARTITION BY neighborhood ORDER BY abs(log_error) DESC, id)::INT AS place,
           saleprice, prediction, log_error
    FROM errors WHERE saleprice IS NOT NULL AND neighborhood IS NOT NULL QUALIFY place <= 5
"""
