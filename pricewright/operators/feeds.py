"""Deduplication of the event feeds, which may contain exact duplicates and out-of-order records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import as_number
from pricewright.operators.ranking import latest_per_key

EVENT_ORDER = ("event_time", "event_id")


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows that share ``keys`` are identical. Streaming state holds only the keys.

    Each task deduplicates locally before the shuffle, so a heavily duplicated row does not cause skew. Spark does
    this automatically for batch queries but not for streams, where each Arrow batch is deduplicated explicitly.
    """
    keys = list(keys)
    if not df.isStreaming:
        # dropDuplicates needs a sort-based aggregate to keep non-key string columns; distinct() avoids the sort.
        return (
            df.distinct()
            if "string" in dict(df.dtypes).values()
            else df.dropDuplicates(keys)
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_at", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def deduplicate_events(listings_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(event_id, *columns)`` for listing events, deduplicated by ``event_id``."""
    return deduplicate(listings_df.select("event_id", *columns), ["event_id"])


def current_listings(listings_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(listing_id, event_time, event_id, *columns)`` from each listing's latest event."""
    return latest_per_key(
        listings_df.select("listing_id", *EVENT_ORDER, *columns),
        ["listing_id"],
        EVENT_ORDER,
    )


def deduplicate_estimates(estimates_df: DataFrame) -> DataFrame:
    """Deduplicate estimates by ``estimate_id``, converting NaN amounts to null."""
    return deduplicate(
        estimates_df.withColumn("amount", as_number("amount")), ["estimate_id"]
    )


def get_valid_estimates(estimates_df: DataFrame) -> DataFrame:
    """Return deduplicated estimates that have both a ``listing_id`` and an ``amount``."""
    return deduplicate_estimates(estimates_df.dropna(subset=["listing_id", "amount"]))


def deduplicate_closings(closings_df: DataFrame) -> DataFrame:
    """Deduplicate closings by ``listing_id``."""
    return deduplicate(closings_df, ["listing_id"])


def get_priced_closings(closings_df: DataFrame) -> DataFrame:
    """Return deduplicated closings with a disclosed sale price."""
    return deduplicate_closings(closings_df.filter(F.col("saleprice").isNotNull()))
