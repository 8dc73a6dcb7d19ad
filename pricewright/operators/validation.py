"""Validation rules that a dataset must pass before training: target presence, row count and column count."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.spec import DatasetRules

Count = int | Column


class RuleResult(NamedTuple):
    rule_name: str
    observed: Count
    passed: bool | Column


def check_rules(
    has_target: Count, n_rows: Count, n_columns: Count, rules: DatasetRules
) -> list[RuleResult]:
    """Evaluate the rules against dataset metrics, given as all ints or all Columns. ``has_target`` is 0 or 1."""
    return [
        RuleResult("has_target", has_target, has_target > 0),
        RuleResult("enough_rows", n_rows, n_rows > rules.rows_above),
        RuleResult("enough_columns", n_columns, n_columns > rules.columns_above),
    ]


def build_rule_results(
    column_names: Column, n_rows: Column, rules: DatasetRules
) -> Column:
    """Build an array of ``(rule_name, observed, passed)`` structs from a dataset's column names and row count."""
    metrics = (
        metric.cast("long")
        for metric in (
            F.array_contains(column_names, rules.target),
            n_rows,
            F.size(column_names),
        )
    )
    return F.array(
        *(
            F.struct(
                F.lit(rule_name).alias("rule_name"),
                observed.alias("observed"),
                passed.alias("passed"),
            )
            for rule_name, observed, passed in check_rules(*metrics, rules)
        )
    )


def validate(df: DataFrame, rules: DatasetRules = DatasetRules()) -> DataFrame:
    """Validate a typed table, returning one ``(rule_name, observed, passed)`` row per rule."""
    return (
        df.groupBy()
        .count()
        .select(F.inline(build_rule_results(F.lit(df.columns), F.col("count"), rules)))
    )


def require_valid(df: DataFrame, rules: DatasetRules = DatasetRules()) -> None:
    """Raise ``DataError`` if the table fails validation, listing every failed rule."""
    failures = [
        f"{result.rule_name} ({result.observed})"
        for result in validate(df, rules).collect()
        if not result.passed
    ]
    if failures:
        raise DataError(f"the dataset fails validation: {', '.join(failures)}")
