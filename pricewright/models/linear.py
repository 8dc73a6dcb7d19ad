"""Linear models solved from a covariance matrix.

Spark aggregates the rows into their moments in one scan. Every fit on those columns, whatever its features or penalty,
is then a small problem whose size is independent of the row count, so a search over many models reads the data once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column, lookup_by_group, quoted
from pricewright.models.base import Model
from pricewright.operators.moments import Moments, compute_moments
from pricewright.storage.location import Location

# Directions in which the standardised features have less variance than this are treated as rounding noise.
_COLLINEARITY_TOLERANCE = 1e-11
_LASSO_TOLERANCE = 1e-9
_LASSO_MAX_ITERATIONS = 50_000


@dataclass(frozen=True)
class LinearModel(Model):
    """An intercept and one coefficient per feature. Prediction is a column expression, so it supports streaming."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def of(
        cls, intercept: float, features: Sequence[str], slopes: np.ndarray
    ) -> LinearModel:
        return cls(float(intercept), dict(zip(features, slopes.tolist(), strict=True)))

    @property
    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *self.coefficients.items()]

    def expression(self) -> Column:
        products = (
            f"{coefficient!r}D * {quoted(name)}"
            for name, coefficient in self.coefficients.items()
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *products]))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.expression())

    def save(self, location: Location) -> None:
        (location / "linear.json").write_json(asdict(self))

    @classmethod
    def load(cls, location: Location) -> LinearModel:
        return cls(**(location / "linear.json").read_json())


def predict_by_group(group_col: str, models: Mapping[object, LinearModel]) -> Column:
    """Predict each row with the model for its ``group_col`` value, or return null if the group has no model."""
    prediction = lookup_by_group(
        group_col, {key: model.intercept for key, model in models.items()}, "double"
    )
    for name in dict.fromkeys(
        name for model in models.values() for name in model.coefficients
    ):
        slopes = {
            key: model.coefficients.get(name, 0.0) for key, model in models.items()
        }
        prediction += lookup_by_group(group_col, slopes, "double") * column(name)
    return prediction


class LeastSquares:
    """Ordinary least squares with an intercept."""

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        key: str | None = None,
    ) -> LinearModel:
        return LinearProblem.of(
            compute_moments(df, [*features, target]), features, target
        ).least_squares()


@dataclass(frozen=True)
class LinearProblem:
    """Sufficient statistics for regressing a target on a set of features.

    ``gram`` is the feature covariance matrix, and ``cross`` holds each feature's covariance with the target.
    """

    features: Sequence[str]
    feature_means: np.ndarray
    target_mean: float
    gram: np.ndarray
    cross: np.ndarray
    target_variance: float

    @classmethod
    def of(
        cls, moments: Moments, features: Sequence[str], target: str
    ) -> LinearProblem:
        means, covariance = moments.select([*features, target])
        return cls(
            features,
            means[:-1],
            means[-1],
            covariance[:-1, :-1],
            covariance[:-1, -1],
            covariance[-1, -1],
        )

    @property
    def has_unique_fit(self) -> bool:
        """Whether the features are full rank: none is constant or a linear combination of the others."""
        return bool(
            np.linalg.eigvalsh(_scale_to_unit_diagonal(self.gram)[0]).min()
            > _COLLINEARITY_TOLERANCE
        )

    def least_squares(self) -> LinearModel:
        """Fit ordinary least squares. If the solution is not unique, use the minimum-norm standardised slopes."""
        return self._model(solve_symmetric(self.gram, self.cross))

    def r_squared(self) -> float:
        """Return the fraction of the target's variance explained by least squares, or 0 for a constant target."""
        explained_variance = solve_symmetric(self.gram, self.cross) @ self.cross
        return (
            float(explained_variance / self.target_variance)
            if self.target_variance
            else 0.0
        )

    def lasso(self, penalty: float) -> tuple[LinearModel, float]:
        """Minimise half the mean squared error plus ``penalty`` times the L1 norm of the slopes.

        Returns the model and its objective value. Coordinate descent runs until the duality gap closes or the
        objective stops improving.
        """
        if penalty <= 0:
            raise ValueError(
                "the penalty must be positive; without one, use least_squares"
            )
        slopes = np.zeros(len(self.features))
        prev_objective = np.inf
        variances = np.diag(self.gram)
        for _ in range(_LASSO_MAX_ITERATIONS):
            for j in np.flatnonzero(variances):
                residual_cov = (
                    self.cross[j] - self.gram[j] @ slopes + variances[j] * slopes[j]
                )
                slopes[j] = (
                    residual_cov - np.clip(residual_cov, -penalty, penalty)
                ) / variances[j]
            objective, lower_bound = self._lasso_bounds(slopes, penalty)
            if (
                objective - lower_bound <= _LASSO_TOLERANCE * objective
                or objective >= prev_objective
            ):
                return self._model(slopes), objective
            new_slopes = self._move_together(slopes, penalty)
            prev_objective = objective
            if self._lasso_bounds(new_slopes, penalty)[0] < objective:
                slopes = new_slopes
        raise RuntimeError(f"the lasso did not converge at penalty {penalty}")

    def _move_together(self, slopes: np.ndarray, penalty: float) -> np.ndarray:
        """Take an active-set step towards the optimum for the current signs, stopping at the first zero crossing.

        Coordinate descent alone converges slowly when features are highly correlated.
        """
        active = np.flatnonzero(slopes)
        current = slopes[active]
        optimum = solve_symmetric(
            self.gram[np.ix_(active, active)],
            self.cross[active] - penalty * np.sign(current),
        )
        sign_flips = optimum * current < 0
        updated = slopes.copy()
        updated[active] += (optimum - current) * np.min(
            current[sign_flips] / (current - optimum)[sign_flips], initial=1.0
        )
        return updated

    def _lasso_bounds(self, slopes: np.ndarray, penalty: float) -> tuple[float, float]:
        """Return the primal objective at ``slopes`` and the dual objective at the residuals scaled to be feasible."""
        residual_target_cov = self.target_variance - slopes @ self.cross
        neg_gradient = self.cross - self.gram @ slopes
        squared_error = residual_target_cov - slopes @ neg_gradient
        dual_scale = penalty / max(np.abs(neg_gradient).max(), penalty)
        objective = squared_error / 2 + penalty * np.abs(slopes).sum()
        return float(objective), float(
            dual_scale * residual_target_cov - dual_scale**2 * squared_error / 2
        )

    def _model(self, slopes: np.ndarray) -> LinearModel:
        return LinearModel.of(
            self.target_mean - slopes @ self.feature_means, self.features, slopes
        )


class SelectionStep(NamedTuple):
    feature: str
    r2: float
    gain: float


def forward_selection(
    moments: Moments,
    candidates: Sequence[str],
    target: str,
    min_gain: float = 0.001,
    tie_tolerance: float = 1e-9,
) -> Iterator[SelectionStep]:
    """Greedily add the candidate that increases R-squared most, until none improves it by at least ``min_gain``.

    Ties within ``tie_tolerance`` are broken by the order of ``candidates``.
    """
    selected: list[str] = []
    current_r2 = 0.0
    while remaining := [name for name in candidates if name not in selected]:
        r2 = {
            name: LinearProblem.of(moments, [*selected, name], target).r_squared()
            for name in remaining
        }
        best = next(
            name for name in remaining if r2[name] >= max(r2.values()) - tie_tolerance
        )
        if r2[best] - current_r2 < min_gain:
            return
        yield SelectionStep(best, r2[best], r2[best] - current_r2)
        selected.append(best)
        current_r2 = r2[best]


def solve_symmetric(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve normal equations that may be singular and whose unknowns are on very different scales."""
    scaled_matrix, scales = _scale_to_unit_diagonal(matrix)
    return (
        np.linalg.lstsq(scaled_matrix, vector / scales, rcond=_COLLINEARITY_TOLERANCE)[
            0
        ]
        / scales
    )


def _scale_to_unit_diagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scales = np.sqrt(np.diag(matrix))
    scales = np.where(scales > 0, scales, 1.0)
    return matrix / np.outer(scales, scales), scales
