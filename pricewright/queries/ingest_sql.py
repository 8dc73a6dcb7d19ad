"""DuckDB SQL equivalents of the CSV ingestion queries."""

from pricewright.functions.csv_fields import MISSING_MARKERS
from pricewright.queries.warehouse_sql import join_sql
from pricewright.spec import DatasetRules


def _split(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    )"""


def _null_if_missing_sql(field: str) -> str:
    return f"(CASE WHEN {field} NOT IN {MISSING_MARKERS} THEN {field} END)"


def _parse_number_sql(field: str) -> str:
    is_numeric = rf"regexp_full_match({field}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"(CASE WHEN {is_numeric} AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END)"


def _field_sql(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _select_features_sql(role: str, preferred: tuple[str, ...]) -> str:
    ranked_columns = (
        f"list(column_name ORDER BY list_position({list(preferred)}, column_name) NULLS LAST, column_no) "
        f"FILTER (column_role = '{role}')"
    )
    return f"({ranked_columns})[1] AS {role}_1, ({ranked_columns})[2] AS {role}_2"


_CSV_CTES = rf"""
    files AS (SELECT source_id, {_split("header_line")} AS header FROM csv_sources WHERE header_line IS NOT NULL),
    file_lines AS (
        SELECT *, {_split("raw_line")} AS fields, regexp_full_match(raw_line, '[ \t]*') AS is_blank
        FROM csv_lines JOIN files USING (source_id)
    ),
    data_lines AS (SELECT * FROM file_lines WHERE NOT is_blank),
    sound_lines AS (SELECT * FROM data_lines WHERE len(fields) <= len(header)),
    sizes AS (
        SELECT source_id, len(files.header) AS n_columns, list_contains(files.header, 'SalePrice') AS has_target,
               count(*) FILTER (NOT is_blank) AS n_rows, count(*) FILTER (is_blank) AS n_blank,
               count(*) FILTER (len(fields) > len(files.header)) AS n_surplus
        FROM files LEFT JOIN file_lines USING (source_id) GROUP BY ALL
    )"""

READ_CSV = f"""
    WITH {_CSV_CTES}
    SELECT source_id, {_null_if_missing_sql(_field_sql("Id"))} AS id,
           {join_sql(lambda name: f"{_parse_number_sql(_field_sql(name))} AS {name.lower()}", DatasetRules.preferred_continuous)},
           {join_sql(lambda name: f"{_null_if_missing_sql(_field_sql(name))} AS {name.lower()}", DatasetRules.preferred_categorical)},
           {_parse_number_sql(_field_sql("SalePrice"))} AS saleprice
    FROM sound_lines
"""

FILE_SIZES = f"WITH {_CSV_CTES} SELECT * FROM sizes"

LOAD_FIRST_VALID = f"""
    WITH checked AS (
        SELECT *, CASE WHEN header_line IS NULL THEN 'absent' WHEN n_surplus > 0 THEN 'unparsable'
                       WHEN NOT has_target THEN 'no_target' WHEN n_rows <= 1000 THEN 'too_few_rows'
                       WHEN n_columns <= 10 THEN 'too_few_columns' ELSE 'loaded' END AS verdict
        FROM csv_sources LEFT JOIN ({FILE_SIZES}) USING (source_id)
    ),
    tried AS (
        SELECT *, CASE WHEN source_id > min(source_id) FILTER (verdict = 'loaded') OVER ()
                       THEN 'not_tried' ELSE verdict END AS outcome,
               outcome NOT IN ('not_tried', 'absent', 'unparsable') AS was_read
        FROM checked
    )
    SELECT source_id, file_path, outcome, CASE WHEN was_read THEN n_rows END AS n_rows,
           CASE WHEN was_read THEN n_columns::INT END AS n_columns
    FROM tried
"""

INFER_CSV_SCHEMA = f"""
    WITH {_CSV_CTES},
    names AS (
        SELECT source_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM files
    ),
    cells AS (
        SELECT names.*, line_id, {_null_if_missing_sql("fields[column_no]")} AS field
        FROM names LEFT JOIN sound_lines USING (source_id)
    ),
    typed AS (
        SELECT source_id, column_no, column_name,
               CASE WHEN count(line_id) = 0 THEN 'string'
                    WHEN count(try_cast(field AS BIGINT)) FILTER (regexp_full_match(field, ' *[+-]?[0-9]+ *'))
                         = count(*) THEN 'long'
                    WHEN count({_parse_number_sql("field")}) = count(field) THEN 'double'
                    WHEN count(*) FILTER (lower(field) IN ('true', 'false')) = count(*) THEN 'boolean'
                    ELSE 'string' END AS data_type,
               count(line_id) - count(field) AS n_missing
        FROM cells GROUP BY source_id, column_no, column_name
    )
    SELECT *, CASE WHEN column_name = 'SalePrice' THEN 'target' WHEN column_name = 'Id' THEN 'id'
                   WHEN data_type = 'string' THEN 'categorical' WHEN data_type = 'boolean' THEN 'ignored'
                   ELSE 'continuous' END AS column_role
    FROM typed
"""

SELECT_FEATURES = f"""
    WITH first_of_name AS (
        SELECT * FROM ({INFER_CSV_SCHEMA})
        QUALIFY row_number() OVER (PARTITION BY source_id, column_name ORDER BY column_no) = 1
    ),
    picked AS (
        SELECT source_id, {_select_features_sql("continuous", DatasetRules.preferred_continuous)},
               {_select_features_sql("categorical", DatasetRules.preferred_categorical)}
        FROM first_of_name GROUP BY source_id
    )
    SELECT *, continuous_2 IS NOT NULL AND categorical_2 IS NOT NULL AS usable FROM picked
"""

CSV_BAD_LINES = f"""
    WITH {_CSV_CTES}
    SELECT line_id, source_id,
           CASE WHEN len(fields) > len(header) THEN 'surplus_fields' WHEN len(fields) < len(header) THEN 'short_line'
                WHEN NOT list_contains(header, 'SalePrice') THEN NULL
                WHEN {_null_if_missing_sql(_field_sql("SalePrice"))} IS NULL THEN 'missing_target'
                WHEN {_parse_number_sql(_field_sql("SalePrice"))} IS NULL THEN 'text_target' END AS reason,
           len(fields)::INT AS n_fields, raw_line
    FROM data_lines WHERE reason IS NOT NULL
"""

VALIDATE_DATASET = f"""
    WITH {_CSV_CTES}
    SELECT source_id, 'has_target' AS rule_name, has_target::BIGINT AS observed, has_target AS passed FROM sizes
    UNION ALL SELECT source_id, 'enough_rows', n_rows, n_rows > 1000 FROM sizes
    UNION ALL SELECT source_id, 'enough_columns', n_columns, n_columns > 10 FROM sizes
"""

HEAD_PREVIEW = f"""
    WITH {_CSV_CTES},
    first_lines AS (
        SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY line_id)::INT AS row_no
        FROM sound_lines QUALIFY row_no <= 5
    )
    SELECT source_id, row_no, column_no, column_name, {_null_if_missing_sql("fields[column_no]")} AS field_text
    FROM (SELECT *, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM first_lines)
"""
