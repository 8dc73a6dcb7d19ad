"""Feature preprocessing: imputation, scaling and encoding, with fitted state that can be saved and reapplied."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.functions.numeric import as_number
from pricewright.operators.encoding import CategoryEncoder
from pricewright.operators.scaling import Scaler
from pricewright.session import run_in_parallel
from pricewright.spec import FeatureSpec
from pricewright.storage.location import Location


def select_model_columns(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select the key, raw feature and target columns."""
    return df.select(*map(column, (spec.key, *spec.raw, spec.target)))


def drop_missing_target(df: DataFrame, target: str) -> DataFrame:
    """Drop rows with a null or NaN target. The redundant null check on the raw column enables predicate pushdown."""
    return df.filter(column(target).isNotNull() & as_number(target).isNotNull())


def assemble_feature_vector(features: Sequence[str]) -> Column:
    """Assemble preprocessed columns into a feature vector for MLlib estimators."""
    return array_to_vector(F.array(*(column(name).cast("double") for name in features)))


@dataclass(frozen=True)
class Preparation:
    """Imputation values, means, scales and category dictionaries, fitted once and applied without refitting."""

    spec: FeatureSpec
    scaler: Scaler
    encoder: CategoryEncoder

    @classmethod
    def fit(
        cls, df: DataFrame, spec: FeatureSpec, by: str | None = None
    ) -> Preparation:
        """Fit the scaler and encoder in parallel, on all rows or per value of the low-cardinality column ``by``."""
        scaler, encoder = run_in_parallel(
            df.sparkSession,
            [
                lambda: Scaler.fit(df, spec.continuous, by),
                lambda: CategoryEncoder.fit(df, spec.categorical, by),
            ],
        )
        return cls(spec, scaler, encoder)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``spec.prepared`` columns and ``has_unseen``, leaving the raw columns unchanged."""
        return self.encoder.transform(self.scaler.transform(df))

    def save(self, location: Location) -> None:
        (location / "features.json").write_json(asdict(self.spec))
        self.scaler.save(location)
        self.encoder.save(location)

    @classmethod
    def load(cls, location: Location) -> Preparation:
        metadata = (location / "features.json").read_json()
        spec = FeatureSpec(
            tuple(metadata["continuous"]),
            tuple(metadata["categorical"]),
            metadata["target"],
            metadata["key"],
        )
        return cls(spec, Scaler.load(location), CategoryEncoder.load(location))
