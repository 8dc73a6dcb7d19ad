"""Linear model analyses: coefficients, feature selection and per-segment models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.functions.numeric import log_error, log_price, root_mean_square
from pricewright.models import HuberRegression
from pricewright.models.linear import LinearProblem, forward_selection, predict_by_group
from pricewright.models.planes import (
    compute_plane_moments,
    pool_within_groups,
    solve_planes,
)
from pricewright.operators.evaluation import rank_by_rmsle
from pricewright.operators.lookup import LookupTable
from pricewright.operators.moments import Moments, compute_moments
from pricewright.operators.preparation import Preparation, drop_missing_target
from pricewright.operators.reshape import create_local_dataframe
from pricewright.operators.scaling import Scaler
from pricewright.plans.holdout import Holdout
from pricewright.spec import FeatureSpec


def coefficients(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Fit least squares on all labeled rows and return ``(term, coefficient, n_rows)``."""
    moments = _compute_labeled_moments(df, spec)
    model = LinearProblem.of(moments, spec.prepared, spec.target).least_squares()
    terms = [(*term, moments.n) for term in model.terms]
    return create_local_dataframe(
        df.sparkSession, terms, "term string, coefficient double, n_rows long"
    )


def fit_huber_regression(
    df: DataFrame, spec: FeatureSpec, threshold: float
) -> DataFrame:
    """Fit a Huber regression on all labeled rows and return ``(term, coefficient, mean_loss, n_rows)``."""
    result = HuberRegression(threshold).minimize(
        _preprocess_labeled_rows(df, spec), spec.prepared, spec.target
    )
    terms = [(*term, result.mean_loss, result.n_rows) for term in result.model.terms]
    return create_local_dataframe(
        df.sparkSession,
        terms,
        "term string, coefficient double, mean_loss double, n_rows long",
    )


def fit_lasso_path(
    df: DataFrame, spec: FeatureSpec, penalties: Sequence[int]
) -> DataFrame:
    """Return ``(penalty, term, coefficient, objective)`` per penalty. Dropped features have a coefficient of exactly 0."""
    problem = LinearProblem.of(
        _compute_labeled_moments(df, spec), spec.prepared, spec.target
    )
    path_rows = []
    for penalty in penalties:
        model, objective = problem.lasso(penalty)
        path_rows += [(penalty, *term, objective) for term in model.terms]
    return create_local_dataframe(
        df.sparkSession,
        path_rows,
        "penalty int, term string, coefficient double, objective double",
    )


def run_forward_selection(df: DataFrame, candidate_spec: FeatureSpec) -> DataFrame:
    """Return ``(step_no, feature, r2, gain)`` for each forward selection step, breaking ties alphabetically."""
    raw_names = {
        prepared: raw
        for raw, prepared in sorted(zip(candidate_spec.raw, candidate_spec.prepared))
    }
    steps = forward_selection(
        _compute_labeled_moments(df, candidate_spec),
        list(raw_names),
        candidate_spec.target,
    )
    step_rows = [
        (step_no, raw_names[step.feature], step.r2, step.gain)
        for step_no, step in enumerate(steps, start=1)
    ]
    return create_local_dataframe(
        df.sparkSession,
        step_rows,
        "step_no int, feature string, r2 double, gain double",
    )


def search_feature_sets(holdout: Holdout, n_per_type: int = 2) -> DataFrame:
    """Rank every combination of ``n_per_type`` continuous and ``n_per_type`` categorical features by test RMSLE.

    All models are fitted in one scan of the training set and scored in one scan of the test set. Ties go to the
    combination whose features come first in the holdout's feature spec.
    """
    spec = holdout.spec
    candidates = [
        replace(spec, continuous=continuous, categorical=categorical)
        for continuous in combinations(spec.continuous, n_per_type)
        for categorical in combinations(spec.categorical, n_per_type)
    ]
    moments = compute_moments(holdout.train, [*spec.prepared, spec.target])
    models = [
        LinearProblem.of(moments, candidate.prepared, spec.target).least_squares()
        for candidate in candidates
    ]
    error = log_price(predict_by_group("choice", dict(enumerate(models)))) - F.col(
        "log_actual"
    )
    scores_df = (
        holdout.test.withColumn("log_actual", log_price(spec.target))
        .withColumn(
            "choice", F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1)))
        )
        .select("choice", error.alias("error"))
        .groupBy("choice")
        .agg(F.count("*").alias("n_test"), root_mean_square("error").alias("rmsle"))
    )
    schema_fields = [
        f"{kind}_{i} string"
        for kind in ("continuous", "categorical")
        for i in range(1, n_per_type + 1)
    ]
    candidates_df = create_local_dataframe(
        holdout.rows.sparkSession,
        [(index, *candidate.raw) for index, candidate in enumerate(candidates)],
        ", ".join(["choice int", *schema_fields]),
    )
    return rank_by_rmsle(
        candidates_df.join(scores_df, "choice", "left").fillna({"n_test": 0}), "choice"
    ).drop("choice")


def fit_segment_models(
    df: DataFrame,
    segment_col: str,
    slope_names: Mapping[str, str],
    target: str,
    min_rows: int = 30,
) -> DataFrame:
    """Fit a separate linear model for each non-null value of ``segment_col``.

    Returns ``(<segment_col>, n, intercept, <two slopes>, rmsle)``. ``slope_names`` maps two numeric features to the
    names of their coefficients. The features are imputed with their global medians and left unscaled, so each slope is
    a price per unit. ``rmsle`` is computed in-sample for each segment. The coefficients and ``rmsle`` are null if a
    segment is too small or its features are collinear.
    """
    imputed_df = Scaler.fit(df, list(slope_names)).fill(df)
    sales_df = (
        drop_missing_target(imputed_df, target)
        .filter(column(segment_col).isNotNull())
        .select(*map(column, (segment_col, *slope_names, target)))
    )
    moments_df = compute_plane_moments(
        sales_df, [segment_col], tuple(slope_names), target
    )
    models = LookupTable.of(
        solve_planes(moments_df, [segment_col], tuple(slope_names.values()), min_rows)
    )
    prediction = sum(
        (F.col(slope) * column(feature) for feature, slope in slope_names.items()),
        F.col("intercept"),
    )
    return (
        models.join(sales_df, [segment_col])
        .withColumn("error", log_error(prediction, target))
        .groupBy(*models.rows.columns)
        .agg(root_mean_square("error").alias("rmsle"))
    )


def compute_price_levels(
    df: DataFrame, segment_col: str, size_cols: tuple[str, str], target: str
) -> DataFrame:
    """Compute each segment's geometric mean price as a multiple of the overall geometric mean.

    Returns ``(<segment_col>, n, raw_level, adjusted_level)``. A segment may look expensive only because its houses are
    large, so the adjusted level controls for size with a fixed-effects regression on log prices: two shared slopes and
    one intercept per segment. The intercepts are derived from the segment means, so one scan fits any number of them.
    Only complete rows with a positive price are used. The adjusted level is null if the two ``size_cols`` are collinear
    within segments.
    """
    sales_df = df.filter(
        column(segment_col).isNotNull() & (column(target) > 0)
    ).withColumn(target, F.log(column(target)))
    moments_df = LookupTable.of(
        compute_plane_moments(sales_df, [segment_col], size_cols, target)
    ).rows
    pooled_fit = solve_planes(
        pool_within_groups(moments_df),
        ["mean_a", "mean_b", "mean_y"],
        ("slope_a", "slope_b"),
    ).first()
    delta_a, delta_b, log_level = (
        F.col(name) - pooled_fit[name] for name in ("mean_a", "mean_b", "mean_y")
    )
    log_adjusted = (
        log_level - delta_a * pooled_fit.slope_a - delta_b * pooled_fit.slope_b
    )
    return moments_df.select(
        segment_col,
        "n",
        F.exp(log_level).alias("raw_level"),
        F.exp(log_adjusted).alias("adjusted_level"),
    )


def _preprocess_labeled_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return Preparation.fit(df, spec).transform(drop_missing_target(df, spec.target))


def _compute_labeled_moments(df: DataFrame, spec: FeatureSpec) -> Moments:
    return compute_moments(
        _preprocess_labeled_rows(df, spec), [*spec.prepared, spec.target]
    )
