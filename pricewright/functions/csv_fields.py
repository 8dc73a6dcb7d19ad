"""Column expressions for splitting CSV lines into fields, parsing them and inferring their types.

Fields are comma-delimited. A double-quoted field may contain commas and doubled quotes. Backslash is not an escape
character.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values in any column. These match the defaults of pandas' CSV reader.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:"{_QUOTED_TEXT}",|[^",][^,]*+,|,)*+"{_QUOTED_TEXT}\z'
)
_STARTS_INSIDE_QUOTES_PATTERN = rf'\A{_QUOTED_TEXT}"(?:,|\z)'
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN = r"\A(?i:true|false)\z"

# One bit flag per field type, so ``bit_or`` can aggregate the types seen in a column.
MISSING = 1
INTEGER = 2
FRACTION = 4
BOOLEAN = 8
TEXT = 16


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def opens_quoted_field(line: Column) -> Column:
    """Check whether the line, parsed as the start of a record, ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES_PATTERN)


def closes_quoted_field(line: Column) -> Column:
    """Check whether the line has an unpaired quote that would validly close a field opened on an earlier line."""
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return (
        line.contains('"')
        & (n_quotes % 2 == 1)
        & line.rlike(_STARTS_INSIDE_QUOTES_PATTERN)
    )


def quote(text: Column) -> Column:
    """Quote the text as a single CSV field, escaping embedded quotes."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def split_fields(line: Column) -> Column:
    """Split the line into unquoted, otherwise unchanged fields. Only lines with quotes use the slower regex path."""
    return F.when(
        line.contains('"'), F.transform(_split_raw_fields(line), _unquote)
    ).otherwise(F.split(line, ","))


def count_fields(line: Column) -> Column:
    """Compute ``size(split_fields(line))`` without splitting lines that contain no quotes."""
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), F.size(_split_raw_fields(line))).otherwise(
        n_commas + 1
    )


def get_field_by_name(fields: Column, header: Column, name: str) -> Column:
    """Return the field for the first header equal to ``name``, or null if none matches or the line is too short."""
    return F.get(fields, (F.array_position(header, name) - 1).cast("int"))


def is_missing(field: Column) -> Column:
    """Check whether the field is null or a missing-value marker."""
    return field.isNull() | field.isin(_marker_literals())


def parse_number(field: Column) -> Column:
    """Parse the field as a finite double, or null. A plain cast would also accept ``1d``, ``0x1p3``, ``Infinity``."""
    number = F.when(field.rlike(_NUMBER), field.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_field(field: Column, data_type: str) -> Column:
    """Parse the field as ``long``, ``double``, ``boolean`` or ``string``. Missing or invalid values become null."""
    if data_type == "long":
        return F.when(field.rlike(_INTEGER), field.try_cast("long"))
    if data_type == "double":
        return parse_number(field)
    if data_type == "boolean":
        return F.when(field.rlike(_BOOLEAN), field.try_cast("boolean"))
    if data_type == "string":
        return F.when(~is_missing(field), field)
    raise ValueError(f"CSV fields cannot be read as {data_type!r}")


def infer_field_type_flag(field: Column) -> Column:
    """Return the bit flag of the narrowest type that matches the field."""
    # Numbers start with a character that sorts before the letters, so most text skips regex matching.
    return (
        F.when(is_missing(field), MISSING)
        .when(
            field >= "A",
            F.when(
                (F.octet_length(field) <= 5) & field.rlike(_BOOLEAN), BOOLEAN
            ).otherwise(TEXT),
        )
        .when(parse_field(field, "long").isNotNull(), INTEGER)
        .when(
            field.rlike(_NUMBER) & (F.abs(field.try_cast("double")) < math.inf),
            FRACTION,
        )
        .otherwise(TEXT)
    )


def infer_column_type(type_flags: Column) -> Column:
    """Infer a column's type from the bitwise OR of its field type flags.

    Missing values widen integers to double and booleans to string.
    """
    return (
        F.when(type_flags == INTEGER, "long")
        .when(type_flags.bitwiseAND(BOOLEAN | TEXT) == 0, "double")
        .when(type_flags == BOOLEAN, "boolean")
        .otherwise("string")
    )


@cache
def _marker_literals() -> list[Column]:
    """Return the markers as literals. Cached because each takes several JVM calls and every column needs them all."""
    return [F.lit(marker) for marker in MISSING_MARKERS]


def _split_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
