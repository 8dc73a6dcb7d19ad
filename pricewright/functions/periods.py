"""Truncate timezone-naive timestamps to calendar periods, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import column


def week_start(timestamp: str | Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(column(timestamp).cast("date"), "week")


def month_start(timestamp: str | Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(column(timestamp).cast("date"), "month")
