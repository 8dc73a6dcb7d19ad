"""A deterministic, exact-size train/test split that depends only on the seed and the row keys.

Each row's key is hashed with the seed, and the rows with the lowest hashes form the test set. The cutoff hash is
found by counting rows per hash bucket, so the full dataset is never sorted or shuffled.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.operators.lookup import LookupTable

# Default holdout: 20% of the rows, sampled with a fixed seed.
TEST_FRACTION = 0.2
SEED = 42

_HASH_BITS = 64
_BITS_PER_SCAN = 12


def ticket(key: str, seed: int) -> Column:
    """Return a seeded hash of the key, for use as a deterministic pseudorandom number."""
    return F.xxhash64(F.lit(seed), column(key))


def compute_test_size(n_rows: int, share: float = TEST_FRACTION) -> int:
    """Return ``ceil(share * n_rows)``, treating ``share`` as an exact decimal to avoid floating-point error."""
    return math.ceil(Fraction(str(share)) * n_rows)


def mark_test_rows(
    rows: DataFrame,
    key: str,
    share: float = TEST_FRACTION,
    seed: int = SEED,
    name: str = "is_test",
    max_ranked: int = 50_000,
) -> DataFrame:
    """Add a boolean column that is true for exactly ``ceil(share * n)`` rows. ``key`` must be unique.

    Each scan buckets the hashes by their next 12 bits and keeps the bucket that contains the cutoff. Once at most
    ``max_ranked`` of that bucket's rows belong to the test set, a top-k query finds the cutoff row. A trillion rows
    take three scans of the key column.
    """
    if not 0 < share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not at {share}")
    key_hash = ticket(key, seed)
    candidates_df = rows.select(key_hash.alias("ticket"), column(key).alias("key"))
    cutoff_rank = None
    for shift in range(_HASH_BITS - _BITS_PER_SCAN, 0, -_BITS_PER_SCAN):
        bucket = F.shiftright("ticket", shift)
        bucket_counts = sorted(candidates_df.groupBy(bucket).count().collect())
        if not bucket_counts:
            return rows.withColumn(name, F.lit(False))
        if cutoff_rank is None:
            cutoff_rank = compute_test_size(
                sum(count for _, count in bucket_counts), share
            )
        cutoff_bucket, cutoff_rank = _locate_rank(bucket_counts, cutoff_rank)
        candidates_df = candidates_df.filter(bucket == cutoff_bucket)
        if cutoff_rank <= max_ranked:
            break
    cutoff = candidates_df.orderBy("ticket", "key").offset(cutoff_rank - 1).first()
    is_test = (key_hash < cutoff.ticket) | (
        (key_hash == cutoff.ticket) & (column(key) <= cutoff.key)
    )
    return rows.withColumn(name, is_test)


def mark_test_rows_by(
    rows: DataFrame,
    key: str,
    by: str,
    share: float = TEST_FRACTION,
    seed: int = SEED,
    max_ranked: int = 50_000,
) -> DataFrame:
    """Add ``is_test`` like ``mark_test_rows``, but stratified by the ``by`` column. All groups share the same scans."""
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    sort_key = F.struct(ticket(key, seed).alias("ticket"), column(key).alias("key"))
    window = Window.partitionBy("_group")
    keyed_df = rows.withColumn("_group", column(by))
    candidates_df = keyed_df.select(
        "_group", sort_key.alias("place"), F.lit(None).cast("long").alias("wanted")
    )
    for shift in range(_HASH_BITS - _BITS_PER_SCAN, 0, -_BITS_PER_SCAN):
        candidates_df = candidates_df.withColumn(
            "bucket", F.shiftright("place.ticket", shift)
        )
        bucket_counts_df = candidates_df.groupBy("_group", "wanted", "bucket").count()
        cumulative_df = bucket_counts_df.withColumns(
            {
                "n": F.sum("count").over(window),
                "so_far": F.sum("count").over(window.orderBy("bucket")),
            }
        )
        cutoff_rank_sql = f"coalesce(wanted, (n * {numerator} + {denominator - 1}) DIV {denominator}) - so_far + count AS wanted"
        cutoff_buckets = LookupTable.of(
            cumulative_df.selectExpr(
                "_group", "bucket", "count", cutoff_rank_sql
            ).filter("wanted BETWEEN 1 AND count")
        )
        candidates_df = cutoff_buckets.join(
            candidates_df.drop("wanted"), ["_group", "bucket"], "inner"
        ).drop("count")
        if cutoff_buckets.rows.filter(F.col("count") > max_ranked).isEmpty():
            break
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(window.orderBy("place"))
    )
    cutoffs = LookupTable.of(
        ranked_df.filter("rank = wanted").select(
            "_group", F.col("place").alias("_last")
        )
    )
    return (
        cutoffs.join(keyed_df, ["_group"])
        .withColumn("is_test", sort_key <= F.col("_last"))
        .drop("_group", "_last")
    )


def _locate_rank(bucket_counts: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row at ``rank`` and the row's rank within it. Both ranks are 1-based."""
    for bucket, count in bucket_counts:
        if rank <= count:
            return bucket, rank
        rank -= count
    raise RuntimeError("the rows changed while they were being split")
