"""Numeric expressions for prices and areas. Null and NaN are both treated as missing, and missing values propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import column

# Decimal places used when reporting scores and comparing models.
SCORE_DECIMALS = 2


def as_number(value: str | Column) -> Column:
    """Cast to double, replacing NaN with null so that aggregates skip it."""
    return F.nanvl(column(value).cast("double"), F.lit(None))


def clamp_nonnegative(value: str | Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest(value, 0)``, this preserves nulls."""
    value = column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def log_price(price: str | Column) -> Column:
    """Compute ``ln(1 + price)``, clamping negative prices to 0."""
    return F.log1p(clamp_nonnegative(price))


def log_error(prediction: str | Column, actual: str | Column) -> Column:
    """Compute the signed error on a log scale. Positive values indicate overprediction."""
    return log_price(prediction) - log_price(actual)


def root_mean_square(value: str | Column) -> Column:
    """Aggregate the non-null values to their root mean square."""
    value = column(value)
    return F.sqrt(F.avg(value * value))


def round_half_even(value: str | Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy.

    Spark's ``round`` and ``bround`` use the decimal representation instead, giving 0.13 for 0.125 and 1.02 for 1.015.
    """
    factor = 10.0**decimals
    return F.rint(column(value) * factor) / factor
