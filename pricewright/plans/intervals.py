"""Prediction intervals for a random forest, calibrated on held-out sales."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.functions.numeric import clamp_nonnegative, log_error
from pricewright.models import Model, RandomForest
from pricewright.operators.quantiles import summarize
from pricewright.operators.split import ticket
from pricewright.plans.holdout import Holdout
from pricewright.session import cached, run_in_parallel
from pricewright.spec import FeatureSpec

# About one in this many training rows is held out from the calibration forest.
_CALIBRATION_MODULUS = 4

_log = logging.getLogger(__name__)


def compute_prediction_intervals(
    holdout: Holdout, coverage: float = 0.8, forest: RandomForest = RandomForest()
) -> DataFrame:
    """Return ``(key, actual, is_test, prediction, price_low, price_high)`` for every row.

    A forest's in-sample residuals underestimate its error. A calibration forest with the same hyperparameters is
    therefore fitted on most of the training rows, and the quantiles of its log residuals on the remainder define the
    interval (split conformal prediction). Neither forest is fitted on test rows. If there are too few training rows to
    split, a warning is logged and the in-sample residuals are used instead.
    """
    spec = holdout.spec
    fit_forest = partial(
        forest.fit, features=spec.prepared, target=spec.target, key=spec.key
    )
    is_calibration = (
        F.pmod(ticket(spec.key, forest.seed + 1), F.lit(_CALIBRATION_MODULUS)) == 0
    )
    if _has_mixed_outcomes(holdout.train, is_calibration):
        fit_jobs = [
            partial(fit_forest, holdout.train),
            partial(fit_forest, holdout.train.filter(~is_calibration)),
        ]
        model, calibration_model = run_in_parallel(holdout.rows.sparkSession, fit_jobs)
        lower, upper = _compute_interval_margins(
            calibration_model, holdout.train.filter(is_calibration), spec, coverage
        )
    else:
        model = fit_forest(holdout.train)
        _log.warning(
            "too few training rows to calibrate on; the ranges come from training errors and are too narrow"
        )
        lower, upper = _compute_interval_margins(model, holdout.train, spec, coverage)
    prediction = F.col("prediction")
    predictions_df = model.predict(holdout.rows, "prediction").withColumn(
        "prediction", clamp_nonnegative(prediction)
    )
    return predictions_df.select(
        column(spec.key),
        column(spec.target).alias("actual"),
        "is_test",
        prediction,
        F.least(
            clamp_nonnegative(F.expm1(F.log1p(prediction) + lower)), prediction
        ).alias("price_low"),
        F.greatest(F.expm1(F.log1p(prediction) + upper), prediction).alias(
            "price_high"
        ),
    )


def _has_mixed_outcomes(df: DataFrame, condition: Column) -> bool:
    """Check whether ``condition`` is true for some rows and false for others. Each scan stops at its first match."""
    return not (df.filter(condition).isEmpty() or df.filter(~condition).isEmpty())


def _compute_interval_margins(
    model: Model, df: DataFrame, spec: FeatureSpec, coverage: float
) -> tuple[float, float]:
    """Return the lower and upper quantiles of the model's log-scale residuals (actual minus predicted) on ``df``."""
    tail_prob = (1 - coverage) / 2
    residual = -log_error("prediction", spec.target)
    with cached(
        model.predict(df, "prediction").select(residual.alias("surprise"))
    ) as residuals_df:
        margins = summarize(
            residuals_df,
            ["surprise"],
            quantiles={"lower": tail_prob, "upper": 1 - tail_prob},
        ).first()
    return margins.lower, margins.upper
