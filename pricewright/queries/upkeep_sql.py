"""DuckDB SQL equivalents of the maintenance queries."""

from pricewright.queries.profiling_sql import NAN_AS_NULL
from pricewright.queries.warehouse import AREA_FEATURES, STANDARD_FEATURES
from pricewright.queries.warehouse_sql import (
    CLOSINGS,
    LATEST_EVENTS,
    least_squares,
    melt_sql,
    number,
    preparation,
    rmsle,
    round_sql,
    scaler_stats_sql,
)

_CHANGE_HISTORY = "(SELECT *, false AS is_delete FROM houses UNION ALL BY NAME SELECT * FROM amendments)"
_ORDER_BY_LATEST = "ORDER BY changed_at DESC NULLS LAST, change_id DESC"
_MODEL_COLUMNS = ", ".join((*STANDARD_FEATURES.raw, "saleprice"))

MERGE_AMENDMENTS = f"""
    SELECT * EXCLUDE (is_delete, change_id, changed_at) {NAN_AS_NULL}
    FROM (SELECT * FROM {_CHANGE_HISTORY} QUALIFY row_number() OVER (PARTITION BY id {_ORDER_BY_LATEST}) = 1)
    WHERE NOT is_delete
"""

REFRESH_SCALER_STATS = f"""
    WITH months AS (SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month_start FROM amendments),
    states AS (
        SELECT * FROM {_CHANGE_HISTORY} JOIN months ON changed_at IS NULL OR changed_at < month_start + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY month_start, id {_ORDER_BY_LATEST}) = 1
    ),
    monthly_tables AS (SELECT * FROM states WHERE NOT is_delete)
    SELECT * FROM {scaler_stats_sql(melt_sql("monthly_tables", AREA_FEATURES, number, "month_start"), "month_start, feature")}
"""

RETRAIN_AND_PROMOTE = f"""
    WITH closed AS (
        SELECT *, closed_at >= TIMESTAMP '2025-06-01' AS is_late FROM {CLOSINGS} JOIN {LATEST_EVENTS} USING (listing_id)
    ),
    candidates AS (
        SELECT 'current' AS fit, false AS is_test, {_MODEL_COLUMNS} FROM houses WHERE year(saledate) < 2020
        UNION ALL SELECT 'current', true, {_MODEL_COLUMNS} FROM closed WHERE is_late
        UNION ALL SELECT 'retrained', false, {_MODEL_COLUMNS} FROM houses
        UNION ALL SELECT 'retrained', is_late, {_MODEL_COLUMNS} FROM closed
    ),
    tagged AS (SELECT * FROM candidates WHERE saleprice IS NOT NULL),
    {preparation("SELECT * FROM tagged WHERE NOT is_test", "SELECT * FROM tagged")},
    {least_squares(trains="NOT is_test")},
    scores AS (
        SELECT fit AS model, n_train, count(*) FILTER (is_test) AS n_test,
               {rmsle("(CASE WHEN is_test THEN prediction END)")} AS rmsle
        FROM predicted GROUP BY fit, n_train
    )
    SELECT *, row_number() OVER (ORDER BY {round_sql("rmsle")}, scores.model) = 1 AS is_active FROM scores
"""
