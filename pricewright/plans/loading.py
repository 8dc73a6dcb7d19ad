"""Load the first valid CSV file from a list of candidates into a persisted, typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricewright.sources.csv_files import FILE_ORDER, LoadAttempt, load_first_valid_csv
from pricewright.spec import DatasetRules
from pricewright.storage.versions import VersionedFolder


def load_first_valid(
    spark: SparkSession,
    paths: Sequence[str],
    output: VersionedFolder,
    rules: DatasetRules = DatasetRules(),
    multi_line: bool | None = None,
) -> list[LoadAttempt]:
    """Publish the first valid file as ``table`` and return the load attempts. Publish nothing if none is valid."""
    typed_csv, attempts = load_first_valid_csv(spark, paths, rules, multi_line)
    if typed_csv is not None:
        with output.publish() as version:
            (version / "table").write_table(typed_csv.rows.drop(*FILE_ORDER))
    return attempts
