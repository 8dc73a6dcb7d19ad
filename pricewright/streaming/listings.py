"""Streaming jobs over listing events: price prediction, current listing state and feature monitoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.columns import lookup_by_group
from pricewright.functions.periods import week_start
from pricewright.models import PriceModels
from pricewright.operators.encoding import CategoryEncoder
from pricewright.operators.feeds import EVENT_ORDER, deduplicate_events, deduplicate
from pricewright.operators.reshape import melt_categorical, melt_numeric, nan_to_null
from pricewright.operators.scaling import Scaler
from pricewright.session import cached
from pricewright.storage.keyed_table import KeyedTable
from pricewright.storage.location import Location
from pricewright.storage.versions import VersionedFolder
from pricewright.streaming.sinks import append_batches, merge_batches, publish_snapshots


@dataclass(frozen=True)
class ListingEventScorer:
    """Appends one price prediction per listing event, using a fixed, pre-trained model."""

    models: PriceModels
    output: VersionedFolder

    def start(self, listings: DataFrame, every: str | None = None) -> StreamingQuery:
        events = deduplicate_events(
            listings, ["listing_id", "event_time", *self.models.preparation.spec.raw]
        )
        return append_batches(
            events, self.output, ["predictions"], self._write_batch, every
        )

    def read(self) -> DataFrame:
        """Return ``(event_id, listing_id, event_time, prediction, has_unseen)`` for every event so far."""
        return self.output.read_appended("predictions")

    def _write_batch(self, events: DataFrame, version: Location) -> None:
        with cached(events):
            predictions = self.models.price(events)
            (version / "predictions").write_table(
                predictions.select(
                    "event_id", "listing_id", "event_time", "prediction", "has_unseen"
                )
            )


class CurrentListings:
    """Upserts events into a table with one row per listing, taking all feature values from its latest event."""

    def __init__(self, features: Sequence[str], output: VersionedFolder) -> None:
        self._features = features
        self._table = KeyedTable(output, ["listing_id"], self._combine)

    def start(self, listings: DataFrame, every: str | None = None) -> StreamingQuery:
        events = nan_to_null(
            deduplicate_events(listings, ["listing_id", "event_time", *self._features])
        )
        return merge_batches(
            events.selectExpr("*", "1L AS n_events", "event_time AS first_seen"),
            self._table,
            every,
        )

    def read(self) -> DataFrame:
        """Return ``(listing_id, event_id, event_time, *features, n_events, first_seen)``."""
        return self._table.read()

    def _combine(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct("event_id", "event_time", *self._features), F.struct(*EVENT_ORDER)
        )
        return (
            df.groupBy("listing_id")
            .agg(
                latest.alias("latest"),
                F.sum("n_events").alias("n_events"),
                F.min("first_seen").alias("first_seen"),
            )
            .select("listing_id", "latest.*", "n_events", "first_seen")
        )


@dataclass(frozen=True)
class FeatureDriftMonitor:
    """Tracks weekly statistics for each numeric feature, including the drift of its mean from the training mean."""

    scaler: Scaler
    output: VersionedFolder

    def start(self, listings: DataFrame, every: str | None = None) -> StreamingQuery:
        features = list(self.scaler.scales)
        events = deduplicate_events(listings, ["event_time", *features]).withColumn(
            "week_start", week_start("event_time")
        )
        weekly_stats = (
            melt_numeric(events, features, ["week_start"])
            .groupBy("week_start", "feature")
            .agg(
                F.count("*").alias("n_events"),
                F.count_if(F.col("value").isNull()).alias("n_missing"),
                F.avg("value").alias("mean_value"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )
        return publish_snapshots(weekly_stats, self.output, self._write_report, every)

    def read(self) -> DataFrame:
        """Return one row per week and feature. ``mean_shift`` is in standard deviations of the training column."""
        return self.output.read("report")

    def _write_report(self, weekly_stats: DataFrame, version: Location) -> None:
        training_stats = {
            name: groups[None] for name, groups in self.scaler.scales.items()
        }
        mean = lookup_by_group(
            "feature",
            {name: stats.mean for name, stats in training_stats.items()},
            "double",
        )
        scale = lookup_by_group(
            "feature",
            {name: stats.scale for name, stats in training_stats.items()},
            "double",
        )
        (version / "report").write_table(
            weekly_stats.withColumn("mean_shift", (F.col("mean_value") - mean) / scale)
        )


class UnseenCategoryMonitor:
    """Tracks categories in incoming events that are missing from a fitted encoder's dictionary."""

    def __init__(self, encoder: CategoryEncoder, output: VersionedFolder) -> None:
        self._encoder = encoder
        self._table = KeyedTable(output, ["feature", "category"], self._combine)

    def start(self, listings: DataFrame, every: str | None = None) -> StreamingQuery:
        dictionary = self._encoder.dictionary
        join_keys = ["feature", "category"]
        known_categories = dictionary.rows.select(join_keys)
        occurrences = melt_categorical(
            listings, list(self._encoder.classes), ["event_id", "event_time"]
        ).dropna()
        if dictionary.is_small:
            # Filter out known categories before deduplicating, so the state store holds only the rare unseen ones.
            occurrences = occurrences.join(
                F.broadcast(known_categories), join_keys, "left_anti"
            )
        updates = deduplicate(occurrences, ["event_id", "feature"]).selectExpr(
            *join_keys,
            "1L AS n_events",
            "event_time AS first_seen",
            "event_time AS last_seen",
        )

        def aggregate_unseen(batch_df: DataFrame) -> DataFrame:
            """Aggregate by category before the anti join, so that a frequent category cannot skew it."""
            return self._combine(batch_df).join(
                known_categories, join_keys, "left_anti"
            )

        return merge_batches(
            updates,
            self._table,
            every,
            None if dictionary.is_small else aggregate_unseen,
        )

    def read(self) -> DataFrame:
        """Return ``(feature, category, n_events, first_seen, last_seen)``."""
        return self._table.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("feature", "category").agg(
            F.sum("n_events").alias("n_events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
