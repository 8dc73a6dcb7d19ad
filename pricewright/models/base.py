"""Common interfaces for regressors and fitted models, so that jobs can use them interchangeably."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from pricewright.storage.location import Location

_MODEL_CLASSES: dict[str, type[Model]] = {}


class Model(ABC):
    """Base class for fitted models. Subclasses are registered on definition, so ``load_model`` can load them."""

    def __init_subclass__(cls) -> None:
        _MODEL_CLASSES[cls.__name__] = cls

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the unclamped prediction to a preprocessed DataFrame as ``output_col``."""

    @abstractmethod
    def save(self, location: Location) -> None:
        """Write the model to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, location: Location) -> Model:
        """Load a model written by ``save``."""


class Regressor(Protocol):
    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        key: str | None = None,
    ) -> Model:
        """Fit on a preprocessed DataFrame. Raises ``DataError`` if it is empty or has missing values.

        ``key`` optionally names a unique key column, which lets a regressor distribute identical rows across tasks.
        """


def save_model(model: Model, location: Location) -> None:
    """Save a model along with its class name."""
    (location / "kind.json").write_json(type(model).__name__)
    model.save(location)


def load_model(location: Location) -> Model:
    """Load a model, dispatching on its saved class name."""
    return _MODEL_CLASSES[(location / "kind.json").read_json()].load(location)
