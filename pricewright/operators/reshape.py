"""Helpers for unpivoting, normalizing, repartitioning and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from pricewright.functions.columns import as_category, column
from pricewright.functions.numeric import as_number

# Spark's default minimum file split size, and the smallest partition that justifies the overhead of a task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_PARTITION_BYTES = 64 * 1024


def melt_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*id_cols, feature, value)`` so that one scan covers all ``columns``. NaN becomes null."""
    return df.unpivot(
        list(map(column, id_cols)),
        [as_number(name).alias(name) for name in columns],
        "feature",
        "value",
    )


def melt_categorical(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``(*id_cols, feature, category)``, casting each category to a string."""
    string_cols = [as_category(name).alias(name) for name in columns]
    return df.unpivot(list(map(column, id_cols)), string_cols, "feature", "category")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            field.name: F.when(~F.isnan(column(field.name)), column(field.name))
            for field in df.schema
            if isinstance(field.dataType, (DoubleType, FloatType))
        }
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A file of a few megabytes is read by a single task, leaving the other cores idle. Larger inputs, and inputs whose
    size Spark cannot estimate, are returned unchanged.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    n_partitions = min(n_cores, n_bytes // _MIN_PARTITION_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of driver-side rows, such as model coefficients.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
