"""DuckDB SQL equivalents of the exact profiling queries."""

from itertools import combinations

from pricewright.queries.warehouse import NUMERIC_COLUMNS, TEXT_FEATURES
from pricewright.queries.warehouse_sql import (
    join_sql,
    histogram_bins_sql,
    melt_sql,
    number,
    round_sql,
    text,
)

_OTHER_COLUMNS = ("id", *TEXT_FEATURES, "centralair", "saledate", "remarks")
_DOUBLE_COLUMNS = ("lotfrontage", "totalbsmtsf", "garagearea", "centerdist")
_MELTED_NUMERIC = melt_sql("houses", NUMERIC_COLUMNS, number)
_MELTED_TEXT = melt_sql("houses", TEXT_FEATURES, text)

NAN_AS_NULL = (
    f"REPLACE ({join_sql(lambda name: f'{number(name)} AS {name}', _DOUBLE_COLUMNS)})"
)


def _histogram_sql(melted_sql: str) -> str:
    return f"""
        SELECT bins.feature AS column_name, bin_no, lo, hi, count(value) AS n
        FROM {histogram_bins_sql(melted_sql)} AS bins
        LEFT JOIN {melted_sql} AS v ON v.feature = bins.feature AND value >= lo AND (value < hi OR bin_no = 29)
        GROUP BY ALL
    """


def _correlation_sql(col_a: str, col_b: str) -> str:
    return f"""
        SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n,
               CASE WHEN min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}) THEN corr({col_a}, {col_b}) END AS correlation
        FROM houses WHERE {number(col_a)} IS NOT NULL AND {number(col_b)} IS NOT NULL
    """


TABLE_SHAPE = """
    WITH sizes AS (SELECT count(*) AS n, count(saleprice) AS n_priced, (n_priced + 4) // 5 AS n_test FROM houses)
    SELECT unnest(['input', 'features', 'train', 'test']) AS stage,
           unnest([n, n, n_priced - n_test, n_test]) AS n_rows, unnest([23, 4, 4, 4]) AS n_columns
    FROM sizes
"""

HEAD = f"SELECT * {NAN_AS_NULL} FROM houses ORDER BY id LIMIT 5"

NULL_COUNTS = f"""
    SELECT feature AS column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           n_missing / n_rows AS missing_share
    FROM (SELECT feature, value::VARCHAR AS value FROM {_MELTED_NUMERIC} UNION ALL {melt_sql("houses", _OTHER_COLUMNS, text)})
    GROUP BY feature
"""

TARGET_SUMMARY = """
    SELECT count(saleprice) AS n, min(saleprice)::DOUBLE AS min_value, max(saleprice)::DOUBLE AS max_value,
           avg(saleprice) AS mean, quantile_cont(saleprice::DOUBLE, 0.5) AS median, stddev_samp(saleprice) AS std
    FROM houses
"""

DESCRIBE_NUMERIC = f"""
    SELECT feature AS column_name, count(value) AS n, {round_sql("avg(value)")} AS mean,
           {round_sql("stddev_samp(value)")} AS std, {round_sql("min(value)")} AS min_value,
           {round_sql("quantile_cont(value, 0.25)")} AS q1, {round_sql("quantile_cont(value, 0.5)")} AS median,
           {round_sql("quantile_cont(value, 0.75)")} AS q3, {round_sql("max(value)")} AS max_value
    FROM {_MELTED_NUMERIC} GROUP BY feature
"""

COLUMN_MEDIAN = f"""
    SELECT feature AS column_name, count(value) AS n, quantile_cont(value, 0.5) AS median
    FROM {_MELTED_NUMERIC} GROUP BY feature
"""

VALUE_COUNTS = f"SELECT feature, value AS category, count(*) AS n FROM {_MELTED_TEXT} WHERE value IS NOT NULL GROUP BY ALL"

COLUMN_MODE = f"""
    WITH leaders AS (SELECT * FROM ({VALUE_COUNTS}) QUALIFY n = max(n) OVER (PARTITION BY feature))
    SELECT feature, coalesce(min(category), 'Unknown') AS mode_value, coalesce(max(n), 0) AS n,
           count(category) AS n_tied
    FROM (SELECT unnest({list(TEXT_FEATURES)}) AS feature) LEFT JOIN leaders USING (feature) GROUP BY feature
"""

TOP_CATEGORIES = f"""
    SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY n DESC, category)::INT AS place, category, n,
           place <= 5 AS in_report
    FROM ({VALUE_COUNTS}) QUALIFY place <= 8
"""

DATASET_PROFILE = f"""
    WITH figures AS (
        SELECT column_name AS subject,
               unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']) AS statistic,
               NULL::VARCHAR AS category, unnest([n, mean, std, min_value, q1, median, q3, max_value]) AS figure
        FROM ({DESCRIBE_NUMERIC})
    )
    SELECT * FROM figures
    WHERE subject IN ('grlivarea', 'totalbsmtsf') OR (subject = 'saleprice' AND statistic NOT IN ('count', 'q1', 'q3'))
    UNION ALL SELECT 'table', unnest(['rows', 'columns']), NULL, unnest([count(*), 23]) FROM houses
    UNION ALL SELECT feature, 'top' || place, category, n FROM ({TOP_CATEGORIES})
              WHERE in_report AND feature IN ('neighborhood', 'housestyle')
"""

HISTOGRAM = _histogram_sql(_MELTED_NUMERIC)

LOG_HISTOGRAM = f"""
    SELECT * EXCLUDE (column_name), (SELECT count(*) FROM houses WHERE saleprice < 0) AS n_rejected
    FROM ({_histogram_sql("(SELECT 'log' AS feature, ln(1 + saleprice) AS value FROM houses WHERE saleprice >= 0)")})
"""

NEIGHBORHOOD_PRICE_SUMMARY = """
    SELECT neighborhood, count(*) AS n_houses, count(saleprice) AS n_priced, min(saleprice) AS min_price,
           max(saleprice) AS max_price, avg(saleprice) AS mean_price,
           quantile_cont(saleprice::DOUBLE, 0.5) AS median_price, stddev_samp(saleprice) AS std_price
    FROM houses GROUP BY neighborhood
"""

NUMERIC_CORRELATIONS = " UNION ALL ".join(
    _correlation_sql(a, b) for a, b in combinations(sorted(NUMERIC_COLUMNS), 2)
)
