"""Stream-stream join of estimates and closings that maintains each valuer's weekly score."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.numeric import log_price
from pricewright.functions.periods import week_start
from pricewright.operators.feeds import get_priced_closings, get_valid_estimates
from pricewright.operators.valuations import mean_squared_log_error
from pricewright.storage.keyed_table import KeyedTable
from pricewright.storage.versions import VersionedFolder
from pricewright.streaming.sinks import merge_batches

_GROUP_KEYS = ("valuer_id", "week_start")


class WeeklyValuerScores:
    """Scores each estimate against its listing's closing, regardless of arrival order, grouped by closing week.

    Join state is partitioned by listing, and one hot key may account for a third of all estimates. To limit skew,
    each task pre-aggregates its estimates by listing and valuer into moments that give the squared error for any price.
    """

    def __init__(self, output: VersionedFolder) -> None:
        self._table = KeyedTable(output, _GROUP_KEYS, self._combine)

    def start(
        self, estimates: DataFrame, closings: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        pairs = _preaggregate_estimates(get_valid_estimates(estimates)).join(
            get_priced_closings(closings), "listing_id"
        )
        error_totals = pairs.select(
            "valuer_id",
            week_start("closed_at").alias("week_start"),
            "n_pairs",
            (
                F.col("n_pairs")
                * mean_squared_log_error("mean", "variance", "saleprice")
            ).alias("squared_error"),
        )
        return merge_batches(error_totals, self._table, every)

    def read(self) -> DataFrame:
        """Return ``(valuer_id, week_start, n_pairs, rmsle)``."""
        return self._table.read().selectExpr(
            *_GROUP_KEYS, "n_pairs", "sqrt(squared_error / n_pairs) AS rmsle"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*_GROUP_KEYS).agg(
            *(F.sum(name).alias(name) for name in ("n_pairs", "squared_error"))
        )


def _preaggregate_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the count, mean and variance of log amounts by listing and valuer within each Arrow batch.

    Uses ``mapInArrow`` because Spark does not allow a streaming aggregation before the join.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(
                ["listing_id", "valuer_id"], use_threads=False
            )
            moments = groups.aggregate(
                [("log", "count"), ("log", "mean"), ("log", "variance")]
            )
            yield from moments.select(
                ["listing_id", "valuer_id", "log_count", "log_mean", "log_variance"]
            ).to_batches()

    log_amounts = estimates.select(
        "listing_id", "valuer_id", log_price("amount").alias("log")
    )
    return log_amounts.mapInArrow(
        compute_moments,
        "listing_id long, valuer_id long, n_pairs long, mean double, variance double",
    )
