"""Cross-validation and backtests of the linear model, with the preparation refitted for every training set.

The rows fall into *parts*, folds or years, and each part trains several fits. The rows are first reduced by part: to
counts of their values, and to sums over the rows with the same categories and gaps. Only those are dealt out to the
fits. So neither the number of jobs nor the work per row grows with the folds or the years.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column, array_literal, lookup_by_group
from pricewright.functions.numeric import as_number, log_error, root_mean_square
from pricewright.models.linear import LinearProblem, predict_by_group
from pricewright.operators.encoding import CategoryEncoder
from pricewright.operators.moments import Moments, compute_moments_by_group
from pricewright.operators.preparation import Preparation, drop_missing_target
from pricewright.operators.profile import value_counts
from pricewright.operators.reshape import melt_numeric
from pricewright.operators.scaling import Scaler, compute_scaler_stats
from pricewright.session import run_in_parallel
from pricewright.spec import FeatureSpec
from pricewright.storage.location import staged

_PART, _FIT = "_part", "_fit"

# Repeats each row of a table by part once for every fit that the part trains.
FoldAssigner = Callable[[DataFrame], DataFrame]


def cross_validate(rows: DataFrame, spec: FeatureSpec, folds: int = 5) -> DataFrame:
    """``(fold, n_train, n_test, rmsle, bias)``. A row's fold is the remainder of its whole-number key."""
    parts = drop_missing_target(rows, spec.target).withColumn(
        _PART, F.pmod(column(spec.key), F.lit(folds)).cast("int")
    )
    other_folds = F.array_remove(F.lit(list(range(folds))), F.col(_PART))
    return _refit_and_score(parts, spec, F.col(_PART), other_folds).withColumnRenamed(
        _FIT, "fold"
    )


def yearly_backtest(rows: DataFrame, spec: FeatureSpec, sold_on: str) -> DataFrame:
    """``(sale_year, n_train, n_test, rmsle, bias)`` for each year but the first, trained on all earlier years."""
    sales = drop_missing_target(rows, spec.target).filter(column(sold_on).isNotNull())
    sales, year = sales.withColumn(_PART, F.year(column(sold_on))), F.col(_PART)
    tested_years = array_literal(
        sorted(found for (found,) in sales.select(year).distinct().collect())[1:], "int"
    )
    # The earliest year is not in the list, so it trains every fit and tests none.
    tests = F.when(year >= F.get(tested_years, 0), year)
    later_years = F.filter(tested_years, lambda other: other > year)
    return _refit_and_score(sales, spec, tests, later_years).withColumnRenamed(
        _FIT, "sale_year"
    )


def _refit_and_score(
    rows: DataFrame, spec: FeatureSpec, tests: Column, trains: Column
) -> DataFrame:
    """Score each fit. ``tests`` is the fit that a part tests, if any, and ``trains`` the array of those it trains.

    The figures of a fit are null if its training rows have no unique least-squares solution.
    """

    def deal(by_part: DataFrame) -> DataFrame:
        return by_part.withColumn(_FIT, F.explode(trains))

    halves = run_in_parallel(
        rows.sparkSession,
        [partial(fit, rows, spec, deal) for fit in (_fit_scalers, _fit_encoders)],
    )
    preparation = Preparation(spec, *halves)
    moments = _compute_preprocessed_moments(rows, preparation, deal)
    complete = {fit: found for fit, found in moments.items() if not found.with_gaps}
    problems = {
        fit: LinearProblem.of(found, spec.prepared, spec.target)
        for fit, found in complete.items()
    }
    models = {
        fit: problem.least_squares()
        for fit, problem in problems.items()
        if problem.has_unique_fit
    }

    testing = preparation.transform(
        rows.withColumn(_FIT, tests).filter(F.col(_FIT).isNotNull())
    )
    errors = testing.select(
        _FIT, log_error(predict_by_group(_FIT, models), spec.target).alias("error")
    )
    n_train = lookup_by_group(
        _FIT, {fit: found.n for fit, found in moments.items()}, "long"
    )
    return errors.groupBy(_FIT).agg(
        F.coalesce(n_train, F.lit(0)).alias("n_train"),
        F.count("*").alias("n_test"),
        root_mean_square("error").alias("rmsle"),
        F.avg("error").alias("bias"),
    )


def _fit_scalers(rows: DataFrame, spec: FeatureSpec, deal: FoldAssigner) -> Scaler:
    if not spec.continuous:
        return Scaler({}, _FIT)
    values = melt_numeric(rows, spec.continuous, [_PART]).withColumnRenamed(
        "feature", "name"
    )
    with staged(values.groupBy(_PART, "name", "value").count()) as counts:
        statistics = compute_scaler_stats(
            deal(counts), ["value"], [_FIT, "name"], weight="count"
        )
    return Scaler.of_statistics(
        statistics.withColumn("feature", F.col("name")).collect(), spec.continuous, _FIT
    )


def _fit_encoders(
    rows: DataFrame, spec: FeatureSpec, deal: FoldAssigner
) -> CategoryEncoder:
    if not spec.categorical:
        return CategoryEncoder.fit(rows, (), _FIT)
    counts = deal(value_counts(rows, spec.categorical, [_PART])).groupBy(
        _FIT, "feature", "category"
    )
    return CategoryEncoder.of_counts(
        counts.agg(F.sum("n").alias("n")), spec.categorical, _FIT
    )


def _compute_preprocessed_moments(
    rows: DataFrame, preparation: Preparation, deal: FoldAssigner
) -> dict[object, Moments]:
    """The moments of each fit's prepared training rows.

    Among rows with the same categories and gaps, any preparation is linear. So the covariance is that of the prepared
    means of such cells, plus the covariance of the numbers within the cells, rescaled.
    """
    spec = preparation.spec
    numeric = [*spec.continuous, spec.target]
    values = [as_number(name) for name in numeric]
    scatter = {
        f"_scatter_{i}_{j}": F.coalesce(
            F.covar_pop(values[min(i, j)], values[max(i, j)]) * F.count("*"), F.lit(0.0)
        )
        for i, j in np.ndindex(len(values), len(values))
    }
    cells = rows.groupBy(
        _PART,
        *map(column, spec.categorical),
        F.array(*map(F.isnull, values)).alias("_gaps"),
    ).agg(
        F.count("*").alias("_rows"),
        *(F.avg(value).alias(name) for name, value in zip(numeric, values)),
        *(value.alias(name) for name, value in scatter.items()),
    )
    with staged(cells) as stored:
        between = compute_moments_by_group(
            preparation.transform(deal(stored)),
            [*spec.prepared, spec.target],
            _FIT,
            "_rows",
        )
        within = deal(stored).groupBy(_FIT).sum(*scatter).collect()

    places = [*range(len(spec.continuous)), -1]
    moments = {}
    for fit, *sums in within:
        fitted = [preparation.scaler.scales[name].get(fit) for name in spec.continuous]
        scales = [*(each.scale if each else np.nan for each in fitted), 1.0]
        covariance = between[fit].covariance.copy()
        rescaled = np.reshape(sums, (len(places), -1)) / np.outer(scales, scales)
        covariance[np.ix_(places, places)] += rescaled / between[fit].n
        moments[fit] = replace(between[fit], covariance=covariance)
    return moments
