"""Tests that job results are unchanged when an executor's shuffle output and cached blocks are repeatedly lost."""

import pytest

from pricewright import Holdout
from pricewright.models import LeastSquares, RandomForest
from pricewright.queries import features, ingest, valuers
from pricewright.queries.warehouse import STANDARD_FEATURES, houses
from tests.support import assert_same_rows, losing_the_executor, collect_tuples


def held_out_prices(spark, data_dir):
    holdout = Holdout.at_random(houses(spark, data_dir), STANDARD_FEATURES)
    models = holdout.fit(
        {"linear": LeastSquares(), "forest": RandomForest(trees=5, max_depth=5)}
    )
    return models.predictions(holdout.test, ["id"])


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "job",
    [
        ingest.read_csv,
        features.category_dictionary,
        valuers.model_leaderboard,
        held_out_prices,
    ],
)
def test_results_are_unchanged_by_executor_loss(spark, odd_dir, job):
    expected = collect_tuples(job(spark, odd_dir))
    with losing_the_executor(spark, every_seconds=0.25):
        assert_same_rows(collect_tuples(job(spark, odd_dir)), expected)
