"""DuckDB SQL versions of the queries on external pricing models."""

from pricewright.queries.warehouse_sql import (
    CLOSINGS,
    ESTIMATES,
    LATEST_EVENTS,
    SCORED_PAIRS,
    clamped,
    number,
    rmsle,
    round_sql,
    scale,
)

_IMPUTED_AREAS = f"coalesce({number('grlivarea')}, mid_x) AS x, coalesce({number('totalbsmtsf')}, mid_y) AS y"

CLAMP_NONNEGATIVE = (
    f"SELECT estimate_id, amount, {clamped('amount')} AS clamped FROM {ESTIMATES}"
)

PREDICTION_SUMMARY = f"""
    SELECT valuer_id, count(amount) AS n, count(*) - count(amount) AS n_missing,
           count(*) FILTER (amount < 0) AS n_clamped, min({clamped("amount")}) AS min_prediction,
           max({clamped("amount")}) AS max_prediction, avg({clamped("amount")}) AS mean_prediction
    FROM {ESTIMATES} GROUP BY valuer_id
"""

RMSLE_BY_VALUER = f"""
    WITH pairs AS (SELECT * FROM {ESTIMATES} JOIN {CLOSINGS} USING (listing_id)),
    scores AS (
        SELECT valuer_id, count(amount + saleprice) AS n_pairs, count(estimate_id) - n_pairs AS n_skipped,
               {rmsle("amount")} AS rmsle_exact
        FROM valuers LEFT JOIN pairs USING (valuer_id) GROUP BY valuer_id
    )
    SELECT *, {round_sql("rmsle_exact")} AS rmsle FROM scores
"""

MODEL_LEADERBOARD = f"""
    WITH last_quotes AS (
        SELECT * FROM {SCORED_PAIRS} WHERE estimated_at < closed_at
        QUALIFY row_number() OVER (PARTITION BY valuer_id, listing_id ORDER BY estimated_at DESC, estimate_id DESC) = 1
    ),
    scores AS (
        SELECT valuer_id, valuer_name, count(*) AS n_pairs, {round_sql(rmsle("amount"))} AS rmsle
        FROM valuers JOIN last_quotes USING (valuer_id) GROUP BY valuer_id, valuer_name
    )
    SELECT *, row_number() OVER (ORDER BY rmsle, valuer_id)::INT AS place FROM scores
"""

BEST_MODEL_BY_NEIGHBORHOOD = f"""
    WITH scores AS (
        SELECT neighborhood, valuer_id, {round_sql(rmsle("amount"))} AS rmsle, count(*) AS n_pairs
        FROM {SCORED_PAIRS} JOIN {LATEST_EVENTS} USING (listing_id)
        WHERE neighborhood IS NOT NULL GROUP BY neighborhood, valuer_id
    )
    SELECT *, count(*) OVER (PARTITION BY neighborhood) AS n_valuers FROM scores
    QUALIFY row_number() OVER (PARTITION BY neighborhood ORDER BY rmsle, valuer_id) = 1
"""

BLEND_VALUATIONS = f"""
    WITH quotes AS (
        SELECT listing_id, valuer_id, ln(1 + amount) AS quote, saleprice,
               coalesce(closed_at < TIMESTAMP '2025-06-01' AND saleprice > 0, false) AS in_fit
        FROM {ESTIMATES} LEFT JOIN {CLOSINGS} USING (listing_id)
        WHERE listing_id IS NOT NULL AND amount > 0 AND (closed_at IS NULL OR estimated_at < closed_at)
        QUALIFY row_number() OVER (PARTITION BY valuer_id, listing_id ORDER BY estimated_at DESC, estimate_id DESC) = 1
    ),
    records AS (
        SELECT valuer_id, avg(quote - ln(1 + saleprice)) AS bias, var_pop(quote - ln(1 + saleprice)) AS spread
        FROM quotes WHERE in_fit GROUP BY valuer_id HAVING spread >= 1e-9
    )
    SELECT listing_id, count(*) AS n_valuers,
           greatest(exp(sum((quote - bias) / spread) / sum(1 / spread)) - 1, 0) AS blended_price, in_fit, saleprice
    FROM quotes JOIN records USING (valuer_id) GROUP BY listing_id, in_fit, saleprice
"""

COMPARABLE_SALES = f"""
    WITH medians AS (
        SELECT quantile_cont({number("grlivarea")}, 0.5) AS mid_x, quantile_cont({number("totalbsmtsf")}, 0.5) AS mid_y
        FROM houses
    ),
    sales AS (SELECT *, {_IMPUTED_AREAS} FROM houses, medians),
    offers AS (SELECT *, {_IMPUTED_AREAS} FROM {LATEST_EVENTS}, medians),
    scales AS (SELECT {scale("x")} AS scale_x, {scale("y")} AS scale_y FROM sales),
    pairs AS (
        SELECT listing_id, id AS house_id, saleprice,
               sqrt(pow((offers.x - sales.x) / scale_x, 2) + pow((offers.y - sales.y) / scale_y, 2)) AS distance
        FROM offers JOIN sales USING (neighborhood), scales WHERE saleprice IS NOT NULL
    ),
    nearest AS (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY distance, house_id DESC)::INT AS place
        FROM pairs QUALIFY place <= 5
    )
    SELECT listing_id, place, house_id, distance, saleprice,
           quantile_cont(saleprice::DOUBLE, 0.5) OVER (PARTITION BY listing_id) AS comparable_price
    FROM nearest
"""
