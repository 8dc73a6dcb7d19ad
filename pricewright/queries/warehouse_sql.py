"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pricewright.queries.warehouse import STANDARD_FEATURES
from pricewright.spec import FeatureSpec

EVENTS = "(SELECT DISTINCT * FROM listings)"
LATEST_EVENTS = f"""(
    SELECT * FROM {EVENTS}
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY event_time DESC, event_id DESC) = 1
)"""
ESTIMATES = "(SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM estimates)"
CLOSINGS = "(SELECT DISTINCT * FROM closings)"
SCORED_PAIRS = f"""(
    SELECT * FROM {ESTIMATES} JOIN {CLOSINGS} USING (listing_id) WHERE amount IS NOT NULL AND saleprice IS NOT NULL
)"""


def number(name: str) -> str:
    return f"(CASE WHEN NOT isnan({name}::DOUBLE) THEN {name}::DOUBLE END)"


def clamped(expr: str) -> str:
    return f"(CASE WHEN {expr} < 0 THEN 0 ELSE {expr} END)"


def log_error(prediction: str, actual: str = "saleprice") -> str:
    return f"(ln(1 + {clamped(prediction)}) - ln(1 + {clamped(actual)}))"


def rmsle(prediction: str, actual: str = "saleprice") -> str:
    return f"sqrt(avg(pow({log_error(prediction, actual)}, 2)))"


def round_sql(expr: str, decimals: int = 2) -> str:
    scaled = f"(({expr}) * {10**decimals})"
    rounded = f"CASE WHEN abs({scaled} - trunc({scaled})) = 0.5 THEN 2 * round({scaled} / 2) ELSE round({scaled}) END"
    return f"({rounded} / {10**decimals})"


def scale(expr: str) -> str:
    return f"CASE WHEN min({expr}) = max({expr}) THEN 1 ELSE stddev_pop({expr}) END"


def join_sql(
    template: Callable[[str], str], names: Iterable[str], separator: str = ", "
) -> str:
    return separator.join(map(template, names))


def melt_sql(
    table: str,
    names: Sequence[str],
    value_expr: Callable[[str], str],
    id_columns: str = "",
) -> str:
    """Build a subquery that unpivots the named columns into ``(id_columns, feature, value)`` rows."""
    id_prefix = f"{id_columns}, " if id_columns else ""
    selects = (
        f"SELECT {id_prefix}'{name}' AS feature, {value_expr(name)} AS value FROM {table}"
        for name in names
    )
    return f"({' UNION ALL '.join(selects)})"


def text(name: str) -> str:
    return f"{name}::VARCHAR"


def scaler_stats_sql(melted: str, keys: str) -> str:
    """Build a subquery that computes ``(keys, n_rows, n_filled, median, mean, scale)`` from a melted table."""
    return f"""(
        SELECT {keys}, count(*) AS n_rows, count(*) - count(value) AS n_filled, any_value(middle) AS median,
               avg(coalesce(value, middle)) AS mean, {scale("coalesce(value, middle)")} AS scale
        FROM {melted}
        JOIN (SELECT {keys}, quantile_cont(value, 0.5) AS middle FROM {melted} GROUP BY ALL) USING ({keys})
        GROUP BY {keys}
    )"""


def histogram_bins_sql(melted: str) -> str:
    """Build a subquery with ``(feature, bin_no, lo, hi)`` for 30 equal-width bins per feature of a melted table."""
    return f"""(
        SELECT feature, bin_no::INT AS bin_no, bin_no * ((b - a) / 30) + a AS lo,
               CASE WHEN bin_no = 29 THEN b ELSE (bin_no + 1) * ((b - a) / 30) + a END AS hi
        FROM (
            SELECT feature, unnest(range(30)) AS bin_no,
                   min(value) - CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS a,
                   max(value) + CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS b
            FROM {melted} WHERE value IS NOT NULL GROUP BY feature
        )
    )"""


def preparation(
    fitted: str = "SELECT 0 AS fit, * FROM houses",
    applied: str | None = None,
    spec: FeatureSpec = STANDARD_FEATURES,
) -> str:
    """Build the preprocessing CTEs, ending in ``prepared``.

    The ``applied`` rows are imputed, scaled and encoded using statistics from the ``fitted`` rows of the same ``fit``.
    """

    def impute(name: str) -> str:
        return f"coalesce({number(name)}, {name}_median)"

    def build_encoding_ctes(name: str) -> str:
        return f"""
            {name}_codes AS (
                SELECT fit, {name}, count(*) AS {name}_n, row_number() OVER (PARTITION BY fit ORDER BY {name}) - 1
                       AS {name}_code
                FROM fitted WHERE {name} IS NOT NULL GROUP BY fit, {name}
            ),
            {name}_modes AS (
                SELECT fit, first({name}_code ORDER BY {name}_n DESC, {name}) AS {name}_mode
                FROM {name}_codes GROUP BY fit
            )"""

    def build_encoding_joins(name: str) -> str:
        return f"LEFT JOIN {name}_codes USING (fit, {name}) LEFT JOIN {name}_modes USING (fit)"

    return f"""
        fitted AS ({fitted}),
        applied AS ({applied or fitted}),
        medians AS (
            SELECT fit, {join_sql(lambda x: f"quantile_cont({number(x)}, 0.5) AS {x}_median", spec.continuous)}
            FROM fitted GROUP BY fit
        ),
        scales AS (
            SELECT fit, {join_sql(lambda x: f"avg({impute(x)}) AS {x}_mean", spec.continuous)},
                   {join_sql(lambda x: f"{scale(impute(x))} AS {x}_scale", spec.continuous)}
            FROM fitted JOIN medians USING (fit) GROUP BY fit
        ),
        {join_sql(build_encoding_ctes, spec.categorical)},
        prepared AS (
            SELECT applied.*,
                   {join_sql(lambda x: f"({impute(x)} - {x}_mean) / {x}_scale AS {x}_scaled", spec.continuous)},
                   {join_sql(lambda x: f"coalesce({x}_code, {x}_mode, 0) AS {x}_encoded", spec.categorical)},
                   {join_sql(lambda x: f"({x} IS NOT NULL AND {x}_code IS NULL)", spec.categorical, " OR ")} AS has_unseen
            FROM applied LEFT JOIN medians USING (fit) LEFT JOIN scales USING (fit)
            {join_sql(build_encoding_joins, spec.categorical, " ")}
        )"""


def least_squares(
    table: str = "prepared",
    trains: str = "saleprice IS NOT NULL",
    features: Sequence[str] = STANDARD_FEATURES.prepared,
    target: str = "saleprice",
) -> str:
    """Build OLS regression CTEs ending in ``model`` (one row per fit) and ``predicted`` (``table`` + ``fitted_value``).

    The normal equations are solved by Gauss-Jordan elimination, one CTE per pivot. A near-zero pivot yields nulls.
    """
    n_features = len(features)
    columns = [*features, target]
    matrix_indices = [(i, j) for i in range(n_features) for j in range(n_features + 1)]
    steps = [f"""step_0 AS (
            SELECT fit, count(*) AS n_train, {", ".join(f"avg({name}) AS mean_{i}" for i, name in enumerate(columns))},
                   {", ".join(f"var_pop({name}) AS variance_{i}" for i, name in enumerate(features))},
                   {", ".join(f"covar_pop({columns[i]}, {columns[j]}) AS m_{i}_{j}" for i, j in matrix_indices)}
            FROM {table} WHERE {trains} GROUP BY fit
        )"""]
    for p in range(n_features):
        pivot = f"(CASE WHEN m_{p}_{p} > 1e-10 * variance_{p} THEN m_{p}_{p} END)"
        updates = (
            ("" if i == p else f"m_{i}_{j} - m_{i}_{p} * ")
            + f"m_{p}_{j} / {pivot} AS m_{i}_{j}"
            for i, j in matrix_indices
        )
        steps.append(
            f"step_{p + 1} AS MATERIALIZED (SELECT * REPLACE ({', '.join(updates)}) FROM step_{p})"
        )
    return f"""
        {", ".join(steps)},
        model AS (
            SELECT fit, n_train, {", ".join(f"m_{i}_{n_features} AS slope_{i}" for i in range(n_features))},
                   mean_{n_features} - ({" + ".join(f"m_{i}_{n_features} * mean_{i}" for i in range(n_features))}) AS intercept
            FROM step_{n_features}
        ),
        predicted AS (
            SELECT *, {clamped("fitted_value")} AS prediction
            FROM (
                SELECT *, intercept + {" + ".join(f"slope_{i} * {x}" for i, x in enumerate(features))} AS fitted_value
                FROM {table} LEFT JOIN model USING (fit)
            )
        )"""
