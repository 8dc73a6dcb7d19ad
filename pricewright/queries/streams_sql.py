"""DuckDB SQL for the expected output of each streaming query once all available input is processed."""

from pricewright.queries.features_sql import SCALER_STATS
from pricewright.queries.ingest_sql import FILE_SIZES, READ_CSV
from pricewright.queries.linear_sql import AREAS_NOT_COLLINEAR, event_predictions_sql
from pricewright.queries.warehouse import AREA_FEATURES, CATEGORICAL_FEATURES
from pricewright.queries.warehouse_sql import (
    EVENTS,
    LATEST_EVENTS,
    SCORED_PAIRS,
    least_squares,
    melt_sql,
    number,
    rmsle,
    text,
)

STREAM_LOAD_CSV = f"""
    SELECT source_id, n_rows - n_surplus AS n_loaded, n_surplus AS n_rejected, n_blank, count(saleprice) AS n_priced,
           avg(saleprice) AS mean_price, has_target AND n_columns > 10 AND n_rows > 1000 AND n_surplus = 0 AS is_valid
    FROM ({FILE_SIZES}) LEFT JOIN ({READ_CSV}) USING (source_id) GROUP BY ALL
"""

STREAM_SCORE_LISTINGS = f"""
    WITH {event_predictions_sql(EVENTS)} SELECT event_id, listing_id, event_time, prediction, has_unseen FROM priced
"""

STREAM_CURRENT_LISTINGS = f"""
    WITH histories AS (
        SELECT listing_id, count(DISTINCT event_id) AS n_events, min(event_time) AS first_seen
        FROM listings GROUP BY listing_id
    )
    SELECT listing_id, event_id, event_time, grlivarea, {number("totalbsmtsf")} AS totalbsmtsf, lotarea,
           {number("garagearea")} AS garagearea, {", ".join(CATEGORICAL_FEATURES)}, n_events, first_seen
    FROM {LATEST_EVENTS} JOIN histories USING (listing_id)
"""

STREAM_FEATURE_MONITOR = f"""
    SELECT date_trunc('week', event_time)::DATE AS week_start, feature, count(*) AS n_events,
           count(*) - count(value) AS n_missing, avg(value) AS mean_value, min(value) AS min_value,
           max(value) AS max_value, (avg(value) - any_value(mean)) / any_value(scale) AS mean_shift
    FROM {melt_sql(EVENTS, AREA_FEATURES, number, "event_time")} JOIN ({SCALER_STATS}) USING (feature) GROUP BY ALL
"""

STREAM_UNSEEN_CATEGORIES = f"""
    SELECT feature, value AS category, count(*) AS n_events, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM {melt_sql(EVENTS, CATEGORICAL_FEATURES, text, "event_time")}
    ANTI JOIN {melt_sql("houses", CATEGORICAL_FEATURES, text)} USING (feature, value)
    WHERE value IS NOT NULL GROUP BY ALL
"""

STREAM_WEEKLY_RMSLE = f"""
    SELECT valuer_id, date_trunc('week', closed_at)::DATE AS week_start, count(*) AS n_pairs, {rmsle("amount")} AS rmsle
    FROM {SCORED_PAIRS} GROUP BY ALL
"""

STREAM_LINEAR_REFIT = f"""
    WITH used AS (
        SELECT year(saledate) AS sold, grlivarea, totalbsmtsf, saleprice FROM houses
        WHERE year(saledate) + grlivarea + {number("totalbsmtsf")} + saleprice IS NOT NULL
    ),
    sales AS (SELECT * FROM used JOIN (SELECT DISTINCT sold AS fit FROM used) ON sold <= fit),
    solvable AS (SELECT fit FROM sales GROUP BY fit HAVING {AREAS_NOT_COLLINEAR}),
    {least_squares("sales", "fit IN (FROM solvable)", AREA_FEATURES[:2])}
    SELECT fit::INT AS sale_year, count(*) AS n, intercept, slope_0 AS per_living_sqft, slope_1 AS per_basement_sqft
    FROM predicted GROUP BY ALL
"""
