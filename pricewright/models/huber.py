"""Huber regression: a linear model that is robust to price outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pricewright.functions.columns import column, quoted
from pricewright.models.linear import LeastSquares, LinearModel, solve_symmetric
from pricewright.session import cached


class HuberFit(NamedTuple):
    """A model with its mean loss, negative gradient, and Hessian terms for inliers (near) and outliers (far)."""

    model: LinearModel
    n_rows: int
    mean_loss: float
    descent: np.ndarray
    near_curvature: np.ndarray
    far_curvature: np.ndarray


@dataclass(frozen=True)
class HuberRegression:
    """Minimise a loss that is quadratic for residuals up to ``threshold`` and linear beyond. No row is dropped.

    MLlib's Huber loss estimates a scale along with the model; here the threshold is fixed, in units of the target.
    Each iteration is one aggregation. Outliers contribute nothing to the true Hessian, so a fraction of their
    reweighted Hessian is added as damping. Full damping gives an iteratively reweighted least squares (IRLS) step,
    which always reduces the loss; no damping gives a Newton step, which converges in a few scans.
    """

    threshold: float
    tolerance: float = 1e-9
    max_scans: int = 300

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        key: str | None = None,
    ) -> LinearModel:
        return self.minimize(df, features, target).model

    def minimize(self, df: DataFrame, features: Sequence[str], target: str) -> HuberFit:
        """Minimise the Huber loss and return the fitted model together with its loss."""
        double_cols = [
            column(name).cast("double").alias(name) for name in (*features, target)
        ]
        with cached(df.select(double_cols)) as train_df:
            best = self._measure(
                train_df, LeastSquares().fit(train_df, features, target), target
            )
            damping = 0.01
            for _ in range(self.max_scans):
                step = solve_symmetric(
                    best.near_curvature + damping * best.far_curvature, best.descent
                )
                if step @ best.descent <= self.tolerance * max(
                    best.mean_loss, self.tolerance
                ):
                    return best
                new_params = (
                    np.array([coefficient for _, coefficient in best.model.terms])
                    + step
                )
                candidate = self._measure(
                    train_df,
                    LinearModel.of(new_params[0], features, new_params[1:]),
                    target,
                )
                if candidate.mean_loss < best.mean_loss:
                    best, damping = candidate, damping / 10
                elif damping < 1:
                    damping = min(damping * 10, 1.0)
                else:
                    # A fully damped (IRLS) step can only fail to reduce the loss because of rounding error.
                    return best
        raise RuntimeError(f"the robust fit did not converge in {self.max_scans} scans")

    def _measure(self, df: DataFrame, model: LinearModel, target: str) -> HuberFit:
        threshold_sql = f"{float(self.threshold)!r}D"
        terms = ["1D", *map(quoted, model.coefficients)]

        def build_hessian_sql(weight_col: str) -> str:
            # Sorting the factors makes symmetric entries the same aggregate, which Spark then computes once.
            entries = (
                f"sum({weight_col} * {' * '.join(sorted((a, b)))})"
                for a in terms
                for b in terms
            )
            return f"array({', '.join(entries)})"

        loss_sql = "sum(_pull * (_residual - _pull / 2))"
        descent_sql = ", ".join(f"sum(_pull * {term})" for term in terms)
        n_rows, loss, descent, inlier_hess, outlier_hess = (
            df.withColumn("_residual", column(target) - model.expression())
            .selectExpr(
                "*",
                f"least(greatest(_residual, -{threshold_sql}), {threshold_sql}) AS _pull",
                f"IF(abs(_residual) <= {threshold_sql}, 1D, 0D) AS _near",
                f"IF(abs(_residual) <= {threshold_sql}, 0D, {threshold_sql} / abs(_residual)) AS _far",
            )
            .selectExpr(
                "count(*)",
                loss_sql,
                f"array({descent_sql})",
                build_hessian_sql("_near"),
                build_hessian_sql("_far"),
            )
            .first()
        )
        inlier_hess, outlier_hess = (
            np.reshape(h, (len(terms), -1)) / n_rows
            for h in (inlier_hess, outlier_hess)
        )
        return HuberFit(
            model,
            n_rows,
            loss / n_rows,
            np.array(descent) / n_rows,
            inlier_hess,
            outlier_hess,
        )
