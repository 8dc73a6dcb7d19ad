"""Helpers for building inputs and comparing results."""

import math
import threading
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.operators.lookup import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from pricewright.operators.reshape import create_local_dataframe

NAN = float("nan")
# Force large-table code paths on small inputs: almost nothing is broadcast, and hot keys are salted.
LARGE_SCALE_SETTINGS = {
    BROADCAST_ROWS_SETTING: 3,
    HOT_KEY_ROWS_SETTING: 40,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def table(spark, schema, rows):
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    return create_local_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def write_rows(path, schema, records):
    """Write dictionaries to a single Parquet file, filling omitted columns with null."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def values(df, column_name):
    return [row[column_name] for row in df.collect()]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


@contextmanager
def settings(spark, chosen):
    original_conf = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_the_executor(spark, every_seconds, times=40):
    """Simulate executor loss by periodically dropping the local executor's shuffle output and cached blocks.

    This triggers the same retries as a real executor failure.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    block_manager = spark_env.blockManager()
    stop_event = threading.Event()

    def inject_faults():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                block_manager.removeRdd(rdd_id)

    fault_thread = threading.Thread(target=inject_faults)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()


def sql(data_dir, query):
    """Return the DuckDB relation for a query over the Parquet tables in a warehouse directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(query)


def assert_matches_sql(df, data_dir, query):
    expected = sql(data_dir, query)
    assert df.columns == expected.columns
    assert_same_rows(collect_tuples(df), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(got, wanted), f"{got} != {wanted}"


def compute_rmsle(prediction, actual):
    return float(
        np.sqrt(
            np.mean(
                (np.log1p(np.maximum(prediction, 0)) - np.log1p(np.maximum(actual, 0)))
                ** 2
            )
        )
    )


def add_intercept(features):
    return np.column_stack([np.ones(len(features)), np.asarray(features, dtype=float)])


def fit_least_squares(features, target):
    return np.linalg.lstsq(
        add_intercept(features), np.asarray(target, dtype=float), rcond=None
    )[0]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_bytes_read(spark):
    """Return the cumulative number of bytes Spark has read from local files."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    return statistics.getLong("bytesRead")


def _values_match(got, wanted):
    if isinstance(got, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return got == wanted


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        (position, value)
        for position, value in enumerate(row)
        if isinstance(value, float)
    ]
