"""Predefined queries over a sales warehouse. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist output write it under ``spark.checkpoint.dir``; see ``warehouse.get_results_folder``. To use a
different folder, call the underlying job in ``pricewright.plans`` or ``pricewright.streaming``. Resumable queries
take the folder as a third argument, ``state_dir``.

Each module has a companion ``<module>_sql`` with DuckDB SQL reference implementations of the queries that SQL can
express. They share no code with the Spark queries, and the tests compare the results of the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricewright.queries import (
    ensembles,
    features,
    ingest,
    linear,
    profiling,
    streams,
    upkeep,
    valuers,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries (the public functions of this package's modules), keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            profiling,
            features,
            linear,
            ensembles,
            valuers,
            upkeep,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
