"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect results, and no job requires them.
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression roughly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job reuses a few hundred generated classes, and the aggregates of a wide model exceed 100 fields.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.maxFields": "200",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is unset, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("pricewright").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_heap_per_task(spark: SparkSession) -> int:
    """Estimate the JVM heap available to each concurrent task, in bytes."""
    if is_local_mode(spark):
        return (
            spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
            // spark.sparkContext.defaultParallelism
        )
    conf = spark.sparkContext._jsc.getConf()
    return (
        conf.getSizeAsMb("spark.executor.memory", "1g")
        * 2**20
        // conf.getInt("spark.executor.cores", 8)
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent actions concurrently in the caller's job group and return their results in order."""
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda action: action(), wrapped_actions))


def materialize_shuffles(rows: DataFrame) -> DataFrame:
    """Run a plan's shuffles eagerly. Actions on the result rerun only the final stage, and nothing is cached."""
    if rows.isLocal():
        return rows
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            rows._jdf.toDF().rdd(), rows._jdf.schema()
        ),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
