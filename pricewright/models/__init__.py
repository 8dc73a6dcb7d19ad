"""Regressors and their fitted models."""

from pricewright.models.adapters import MllibRegressor, OnLogPrices
from pricewright.models.base import Model, Regressor
from pricewright.models.bundle import (
    FOREST,
    FOREST_ONLY,
    LINEAR,
    LINEAR_ONLY,
    STANDARD_REGRESSORS,
    PriceModels,
)
from pricewright.models.huber import HuberRegression
from pricewright.models.linear import LeastSquares, LinearModel
from pricewright.models.trees import BoostedTrees, RandomForest, TreeEnsemble, TreeModel

__all__ = [
    "FOREST",
    "FOREST_ONLY",
    "LINEAR",
    "LINEAR_ONLY",
    "STANDARD_REGRESSORS",
    "BoostedTrees",
    "HuberRegression",
    "LeastSquares",
    "LinearModel",
    "MllibRegressor",
    "Model",
    "OnLogPrices",
    "PriceModels",
    "RandomForest",
    "Regressor",
    "TreeEnsemble",
    "TreeModel",
]
