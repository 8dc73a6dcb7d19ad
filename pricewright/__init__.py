"""Profile house sales, prepare features, and train, score and monitor price models on Apache Spark."""

from pricewright.errors import DataError
from pricewright.models import PriceModels
from pricewright.operators.preparation import Preparation
from pricewright.plans.holdout import Holdout
from pricewright.plans.price_model_run import run_price_models
from pricewright.session import get_session
from pricewright.sources.csv_files import read_csv
from pricewright.spec import DatasetRules, FeatureSpec
from pricewright.storage.location import Location
from pricewright.storage.versions import VersionedFolder

__all__ = [
    "DataError",
    "DatasetRules",
    "FeatureSpec",
    "Holdout",
    "Location",
    "Preparation",
    "PriceModels",
    "VersionedFolder",
    "get_session",
    "read_csv",
    "run_price_models",
]
