"""Schema inference and type casting for CSV records, whether read from files or parsed from a table of lines.

A *record* is a data line with the string array columns ``header`` and ``fields``, plus an ``is_surplus`` flag that
marks a line with more fields than its header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.functions.csv_fields import (
    MISSING,
    infer_column_type,
    infer_field_type_flag,
    get_field_by_name,
    parse_field,
)

# Schema of a sale record, as header name to data type. Any other columns in a file are ignored.
SALE_COLUMNS = {
    "Id": "string",
    "GrLivArea": "double",
    "TotalBsmtSF": "double",
    "LotArea": "double",
    "GarageArea": "double",
    "Neighborhood": "string",
    "HouseStyle": "string",
    "BldgType": "string",
    "RoofStyle": "string",
    "SalePrice": "double",
}


def apply_schema(
    records: DataFrame,
    schema: Mapping[str, str],
    keep: Sequence[str] = (),
    with_surplus: bool = False,
) -> DataFrame:
    """Select fields by header name and cast them to the types in ``schema``, lowercasing the column names.

    Records with extra fields are dropped unless ``with_surplus`` is set.
    """
    fields, header = F.col("fields"), F.col("header")
    selected_df = (
        records if with_surplus else records.filter(~F.col("is_surplus"))
    ).select(
        *keep,
        *(
            get_field_by_name(fields, header, name).alias(name.lower())
            for name in schema
        ),
    )
    return selected_df.withColumns(
        {
            name.lower(): parse_field(column(name.lower()), data_type)
            for name, data_type in schema.items()
        }
    )


def infer_types(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer types from every field in one scan, returning ``(*by, column_no, data_type, n_missing, n_rows, n_surplus)``.

    Records with extra fields are counted but do not affect the inferred types. An empty dataset yields no rows.
    """
    # Pad short lines with nulls so that every header column has a field.
    padded_fields = F.expr(
        """CASE WHEN size(fields) = size(header) THEN fields
           ELSE slice(concat(fields, array_repeat(NULL, size(header))), 1, size(header)) END"""
    )
    cells_df = records.select(
        *by, "is_surplus", F.posexplode_outer(padded_fields).alias("position", "field")
    ).select(
        *by,
        (F.col("position") + 1).alias("column_no"),
        F.when(~F.col("is_surplus"), infer_field_type_flag(F.col("field"))).alias(
            "kind"
        ),
    )
    return cells_df.groupBy(*by, "column_no").agg(
        infer_column_type(F.bit_or("kind")).alias("data_type"),
        F.count_if(F.col("kind") == MISSING).alias("n_missing"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("kind").isNull()).alias("n_surplus"),
    )
