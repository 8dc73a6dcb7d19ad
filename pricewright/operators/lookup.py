"""Skew-tolerant joins of a fact table to a lookup table of any size with few rows per key.

Lookup tables that measure small enough are broadcast. Larger ones use a salted shuffle join that spreads hot keys
across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, NumericType, StringType

from pricewright.functions.columns import column
from pricewright.operators.reshape import create_local_dataframe
from pricewright.session import materialize_shuffles
from pricewright.storage.location import materialize

BROADCAST_ROWS_SETTING = "spark.pricewright.broadcastRows"
HOT_KEY_ROWS_SETTING = "spark.pricewright.hotKeyRows"

_DEFAULT_BROADCAST_ROWS = 1_000_000
_DEFAULT_HOT_KEY_ROWS = 500_000
_MAX_VARIABLE_WIDTH_BYTES = 64 * 1024 * 1024
# Rows embedded in the query plan can be reread without a job, but more than this many slow down planning.
_MAX_LITERAL_ROWS = 50_000
# Any key outside this many most frequent keys holds under 0.01% of the rows and is joined without salting.
_MAX_SALTED_KEYS = 10_000
# Sampling this many rows per salt bucket estimates a hot key's row count to within 10%.
_SAMPLE_PER_SALT = 500


def try_collect_as_literal(
    df: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame | None:
    """Collect ``df`` into a local DataFrame, or return ``None`` if it exceeds the row or byte limit.

    The check itself is bounded: it fetches at most one row over the limit, and no variable-width data from rows that
    exceed the per-row byte budget. ``finish`` is a final transformation that is only suitable for small tables and
    must preserve the row count.
    """
    max_rows = min(_MAX_LITERAL_ROWS, _get_broadcast_row_limit(df.sparkSession))
    limited_df = df.limit(max_rows + 1)
    limited_df = finish(limited_df) if finish else limited_df
    within_budget = _variable_row_size(limited_df) <= _MAX_VARIABLE_WIDTH_BYTES // (
        max_rows + 1
    )
    masked_cols = {
        name: F.when(within_budget, column(name))
        for name in _variable_column_sizes(limited_df)
    }
    arrow_table = limited_df.withColumns(
        {"_fits": within_budget} | masked_cols
    ).toArrow()
    if arrow_table.num_rows > max_rows or not arrow_table["_fits"].to_numpy().all():
        return None
    return df.sparkSession.createDataFrame(
        arrow_table.drop_columns("_fits"), limited_df.schema
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. This scans ``df``, so it should be cheap to read.

    The only supported variable-width types are strings, binary and numeric arrays.
    """
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(_variable_row_size(df))).first()
    return (
        n_rows <= _get_broadcast_row_limit(df.sparkSession)
        and (n_bytes or 0) <= _MAX_VARIABLE_WIDTH_BYTES
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize ``df`` eagerly, so that later joins neither recompute it nor rely on size estimates."""
        df = materialize_shuffles(df)
        local_df = try_collect_as_literal(df)
        return (
            cls.measured(materialize(df)) if local_df is None else cls(local_df, True)
        )

    @classmethod
    def measured(cls, materialized_df: DataFrame) -> LookupTable:
        """Wrap an already materialized DataFrame, checking whether it can be broadcast."""
        return cls(materialized_df, fits_broadcast(materialized_df))

    def narrow(self, condition: Column, *columns: str | Column) -> LookupTable:
        """Filter and project the table. A subset of a large table is measured again, as it may be broadcastable."""
        subset_df = self.rows.filter(condition).select(*columns)
        return (
            LookupTable(subset_df, True)
            if self.is_small
            else LookupTable.measured(subset_df)
        )

    def join(
        self, facts_df: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Add the table's non-key columns to ``facts_df`` with a null-safe left or inner join."""
        if self.is_small:
            return _join_null_safe(facts_df, F.broadcast(self.rows), on, how)
        return salted_join(facts_df, self.rows, on, how)


def salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe left or inner join, salting the hot keys of ``facts_df`` to avoid skew.

    Hot keys are detected by sampling, which affects only the partitioning; every row is still joined. Each hot key
    gets salts in proportion to its row count, and only hot-key rows of ``lookup_df`` are replicated. A fact row's salt
    is derived from its input partition ID, which is stable across task retries and, unlike a row hash, also spreads
    identical rows.
    """
    spark = facts_df.sparkSession
    rows_per_salt = int(
        spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = F.xxhash64(*map(column, on))
    sample_per_salt = min(_SAMPLE_PER_SALT, rows_per_salt)
    hot_keys = (
        facts_df.select(key_hash.alias("_key_hash"))
        .sample(fraction=sample_per_salt / rows_per_salt, seed=0)
        .groupBy("_key_hash")
        .agg(F.ceil(F.count("*") / sample_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return _join_null_safe(facts_df, lookup_df, on, how)

    hot_keys_df = F.broadcast(
        create_local_dataframe(spark, hot_keys, "_key_hash long, _salts long")
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = df.withColumn("_key_hash", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salted_facts_df = with_salt(
        facts_df, F.pmod(F.xxhash64(F.spark_partition_id()), n_salts)
    )
    replicated_lookup_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _join_null_safe(
        salted_facts_df, replicated_lookup_df, [*on, "_salt"], how
    ).drop("_salt")


def _get_broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def _variable_column_sizes(df: DataFrame) -> dict[str, Column]:
    """Map each variable-width column to an expression for its per-row size in bytes."""
    sizes = {}
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes[field.name] = F.octet_length(column(field.name))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            sizes[field.name] = F.array_size(column(field.name)).cast("long") * 8
    return sizes


def _variable_row_size(df: DataFrame) -> Column:
    return sum(
        map(F.zeroifnull, _variable_column_sizes(df).values()), F.lit(0).cast("long")
    )


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_right_key_{i}" for i, name in enumerate(on)}
    join_conditions = [
        column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())
