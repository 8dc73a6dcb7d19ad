"""Feature specification for models and validation rules for training datasets."""

from __future__ import annotations

from dataclasses import dataclass


def scaled_name(name: str) -> str:
    return f"{name}_scaled"


def encoded_name(name: str) -> str:
    return f"{name}_encoded"


@dataclass(frozen=True)
class FeatureSpec:
    """A model's feature, target and key columns. ``key`` is the primary key: unique and non-null."""

    continuous: tuple[str, ...]
    categorical: tuple[str, ...]
    target: str = "saleprice"
    key: str = "id"

    @property
    def raw(self) -> tuple[str, ...]:
        """The input feature columns."""
        return (*self.continuous, *self.categorical)

    @property
    def prepared(self) -> tuple[str, ...]:
        """The preprocessed feature columns, in the order of ``raw``: scaled first, then encoded."""
        return (
            *map(scaled_name, self.continuous),
            *map(encoded_name, self.categorical),
        )


@dataclass(frozen=True)
class DatasetRules:
    """Validation and feature selection rules for a training dataset. Column names are matched exactly."""

    # Defaults for a standard house-sales file: the target and ID columns, exclusive lower bounds on the row and
    # column counts, and the features to use when present, in priority order.
    target: str = "SalePrice"
    id_column: str = "Id"
    rows_above: int = 1000
    columns_above: int = 10
    preferred_continuous: tuple[str, ...] = (
        "GrLivArea",
        "TotalBsmtSF",
        "LotArea",
        "GarageArea",
    )
    preferred_categorical: tuple[str, ...] = (
        "Neighborhood",
        "HouseStyle",
        "BldgType",
        "RoofStyle",
    )
    features_per_role: int = 2
