"""DuckDB SQL reference implementations of the feature queries."""

from pricewright.queries.warehouse import (
    AREA_FEATURES,
    CATEGORICAL_FEATURES,
    ENCODED_FEATURES,
    NUMERIC_FEATURES,
    STANDARD_FEATURES,
    TEXT_FEATURES,
)
from pricewright.queries.warehouse_sql import (
    EVENTS,
    clamped,
    join_sql,
    histogram_bins_sql,
    melt_sql,
    number,
    preparation,
    round_sql,
    scaler_stats_sql,
    text,
)
from pricewright.spec import FeatureSpec, encoded_name, scaled_name

_PREPROCESSED_COLUMNS = ", ".join(STANDARD_FEATURES.prepared)


def _impute_median_sql(name: str) -> str:
    return f"coalesce({number(name)}, (SELECT quantile_cont({number(name)}, 0.5) FROM houses)) AS {name}"


def _impute_mode_sql(name: str) -> str:
    mode = f"SELECT {name} FROM houses WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"
    return f"coalesce({name}, ({mode}), 'Unknown') AS {name}"


PREPROCESS_FEATURES = (
    f"WITH {preparation()} SELECT id, {_PREPROCESSED_COLUMNS}, saleprice FROM prepared"
)

PROJECT_FEATURES_TARGET = f"""
    SELECT id, grlivarea, {number("totalbsmtsf")} AS totalbsmtsf, neighborhood, housestyle, saleprice FROM houses
"""

ASSEMBLE_FEATURES = f"WITH {preparation()} SELECT id, [{_PREPROCESSED_COLUMNS}] AS features FROM prepared"

IMPUTE_MEDIAN = f"""
    SELECT id, {join_sql(_impute_median_sql, NUMERIC_FEATURES)},
           {join_sql(lambda name: f"({number('houses.' + name)} IS NULL)::INT", NUMERIC_FEATURES, " + ")} AS n_filled
    FROM houses
"""

IMPUTE_MODE = f"""
    SELECT id, {join_sql(_impute_mode_sql, TEXT_FEATURES)},
           {join_sql(lambda name: f"(houses.{name} IS NULL)::INT", TEXT_FEATURES, " + ")} AS n_filled
    FROM houses
"""

SCALER_STATS = f"""
    SELECT * EXCLUDE (n_rows) FROM {scaler_stats_sql(melt_sql("houses", NUMERIC_FEATURES, number), "feature")}
"""

STANDARDIZE = f"""
    WITH {preparation(spec=FeatureSpec(NUMERIC_FEATURES, CATEGORICAL_FEATURES[:1]))}
    SELECT id, {join_sql(scaled_name, NUMERIC_FEATURES)} FROM prepared
"""

CATEGORY_DICTIONARY = f"""
    WITH known AS (SELECT DISTINCT * FROM {melt_sql("houses", ENCODED_FEATURES, text)} WHERE value IS NOT NULL)
    SELECT feature, coalesce(value, 'Unknown') AS category,
           row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code,
           count(*) OVER (PARTITION BY feature) AS n_classes
    FROM (SELECT unnest({list(ENCODED_FEATURES)}) AS feature) LEFT JOIN known USING (feature)
"""

LABEL_ENCODE = f"""
    WITH as_text AS (SELECT 0 AS fit, * REPLACE (dwellingcode::VARCHAR AS dwellingcode) FROM houses),
    {preparation("SELECT * FROM as_text", spec=FeatureSpec(AREA_FEATURES[:1], ENCODED_FEATURES))}
    SELECT id, {join_sql(encoded_name, ENCODED_FEATURES)} FROM prepared
"""

CATEGORY_AS_STRING = (
    "SELECT id, dwellingcode, dwellingcode::VARCHAR AS category FROM houses"
)

LOG1P_TRANSFORM = (
    f"SELECT id, saleprice, ln(1 + {clamped('saleprice')}) AS log_price FROM houses"
)

ROUND_HALF_EVEN = f"""
    SELECT id, {round_sql("rate", 2)} AS per_sqft_2, {round_sql("rate", 4)} AS per_sqft_4
    FROM (SELECT id, saleprice / nullif(grlivarea, 0) AS rate FROM houses)
"""

TRANSFORM_LISTINGS = f"""
    WITH {preparation(applied=f"SELECT 0 AS fit, * FROM {EVENTS}")}
    SELECT event_id, listing_id, {_PREPROCESSED_COLUMNS}, has_unseen FROM prepared
"""

PREPROCESS_WITHOUT_LEAK = f"""
    WITH marked AS (SELECT 0 AS fit, *, coalesce(saledate < DATE '2024-01-01', false) AS in_fit FROM houses),
    {preparation("SELECT * FROM marked WHERE in_fit", "SELECT * FROM marked")}
    SELECT id, in_fit, {_PREPROCESSED_COLUMNS}, has_unseen FROM prepared
"""

FEATURE_DRIFT = f"""
    WITH everything AS (
        SELECT date_trunc('month', event_time)::DATE AS month_start, {", ".join(AREA_FEATURES + CATEGORICAL_FEATURES)} FROM {EVENTS}
        UNION ALL SELECT NULL, {", ".join(AREA_FEATURES + CATEGORICAL_FEATURES)} FROM houses
    ),
    inner_edges AS (
        SELECT feature, list(lo) AS edges FROM {histogram_bins_sql(melt_sql("houses", AREA_FEATURES, number))}
        WHERE bin_no > 0 GROUP BY feature
    ),
    members AS (
        SELECT month_start, feature, value AS bucket FROM {melt_sql("everything", CATEGORICAL_FEATURES, text, "month_start")}
        UNION ALL
        SELECT month_start, feature,
               CASE WHEN value IS NOT NULL THEN coalesce(len(list_filter(edges, lambda e: e <= value)), 0)::VARCHAR END
        FROM {melt_sql("everything", AREA_FEATURES, number, "month_start")} LEFT JOIN inner_edges USING (feature)
    ),
    shares AS (
        SELECT *, sum(n) OVER (PARTITION BY month_start, feature)::BIGINT AS total, n / total AS share
        FROM (SELECT *, count(*) AS n FROM members GROUP BY ALL)
    ),
    months AS (
        SELECT month_start, feature, total AS n_events, coalesce(sum(share) FILTER (bucket IS NULL), 0) AS missing_share
        FROM shares WHERE month_start IS NOT NULL GROUP BY ALL
    ),
    gaps AS (
        SELECT month_start, feature, bucket, sum(share) AS gap
        FROM (
            SELECT month_start, feature, bucket, share FROM shares WHERE month_start IS NOT NULL
            UNION ALL
            SELECT months.month_start, feature, bucket, -share
            FROM shares JOIN months USING (feature) WHERE shares.month_start IS NULL
        )
        GROUP BY ALL
    )
    SELECT month_start, feature, n_events, sum(abs(gap)) / 2 AS distance, missing_share
    FROM gaps JOIN months USING (month_start, feature) GROUP BY ALL
"""
