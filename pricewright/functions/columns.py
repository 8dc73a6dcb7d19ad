"""Helpers for referencing columns by exact name and looking up per-group constants."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY_TYPES = {int: "long", str: "string", date: "date"}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the top-level column with this exact name. A ``Column`` argument is returned unchanged."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def as_category(name: str | Column) -> Column:
    """Cast a categorical column to string. Categories compare lexicographically, so ``10`` sorts before ``2``."""
    return column(name).cast("string")


def array_literal(items: Iterable[object], item_type: str) -> Column:
    """Build an array literal. Unlike ``lit(list)``, this avoids a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(list(items), default=str)), f"array<{item_type}>"
    )


def lookup_by_group(
    group_col: str | None, values: Mapping[object, object], data_type: str
) -> Column:
    """Look up each row's ``group_col`` value in ``values``, returning null if there is no entry.

    Keys are integers, strings or dates. If ``group_col`` is ``None``, the only key is ``None``.
    """
    if group_col is None or not values:
        return F.lit(values.get(None)).cast(data_type)
    if list(values) == list(range(len(values))):
        # Spark map lookups are linear scans, whereas array indexing is O(1).
        return F.get(array_literal(values.values(), data_type), column(group_col))
    keys = array_literal(values, _KEY_TYPES[type(next(iter(values)))])
    return F.try_element_at(
        F.map_from_arrays(keys, array_literal(values.values(), data_type)),
        column(group_col),
    )
