"""Versioned output folders with atomic publishing.

Each run writes to a new subfolder and then commits it by creating a marker file under ``_published``. Readers use
the latest marker. A failed run leaves the previous outputs visible, and a successful rerun replaces all of them,
including those that it no longer produces.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.storage.location import Location

_log = logging.getLogger(__name__)

_COMPACTION_INTERVAL = 8
_COMPACTED = "folded"


class VersionedFolder:
    """A folder of numbered versions that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = Location(spark, path)
        self._markers = self.root / "_published"
        self._published_here: list[str] = []

    def versions(self) -> list[Location]:
        """Return the published versions, oldest first."""
        return [self.root / name for name in self._markers.names()]

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._markers.names())

    def last_number(self) -> int:
        """Return the latest version number, or -1 if nothing has been published."""
        names = self._markers.names()
        return _parse_version_number(names[-1]) if names else -1

    def current(self) -> Location:
        """Return the location of the latest version."""
        return self._require_versions()[-1]

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from the latest version."""
        return (self.current() / table).read_table(schema)

    def read_appended(self, table: str) -> DataFrame:
        """Read a table written with ``append``, across all versions."""
        self._require_versions()
        return self._read_parts(self._appended_parts().values(), table)

    @contextmanager
    def append(self, version_number: int, tables: Sequence[str]) -> Iterator[Location]:
        """Like ``publish``, for a version that appends its rows to ``tables``.

        Compaction is tiered: every 8th version compacts the last 8 into one folder, every 64th the last 64, and so
        on. For each tier, a read opens at most 7 folders and a row is rewritten once.
        """
        existing_parts = self._appended_parts()
        span = 1
        while (version_number + 1) % (span * _COMPACTION_INTERVAL) == 0:
            span *= _COMPACTION_INTERVAL
        with self.publish(version_number) as version:
            yield version
            if span > 1:
                parts = [
                    version,
                    *(
                        part
                        for name, part in existing_parts.items()
                        if _parse_version_number(name) > version_number - span
                    ),
                ]
                for table in tables:
                    (version / _COMPACTED / table).write_table(
                        self._read_parts(parts, table)
                    )
                (version / _COMPACTED / "span.json").write_json(span)
        if span > 1:
            # Retain the versions just compacted until the next compaction, for in-flight readers.
            self._remove_own(
                [
                    name
                    for name in self._published_here[:-1]
                    if name not in existing_parts
                ]
            )

    @contextmanager
    def publish(self, version_number: int | None = None) -> Iterator[Location]:
        """Yield a new location and commit it as the latest version if the block exits without an error."""
        version_number = (
            self.last_number() + 1 if version_number is None else version_number
        )
        name = f"{version_number:010d}-{uuid.uuid4().hex[:12]}"
        yield self.root / name
        (self._markers / name).write_json({"version": version_number})
        self._published_here.append(name)
        _log.info("published %s", (self.root / name).path)

    def retire(self, keep: int) -> None:
        """Delete the versions published by this instance, except the latest ``keep`` (at least one).

        This stops a long-running stream from accumulating snapshots. Versions from earlier runs are never deleted.
        """
        self._remove_own(self._published_here[: -max(keep, 1)])

    def _remove_own(self, names: Sequence[str]) -> None:
        for name in names:
            self._published_here.remove(name)
            for location in (self._markers / name, self.root / name):
                file_system, path = location.hadoop_handles()
                file_system.delete(path, True)

    def _appended_parts(self) -> dict[str, Location]:
        """Return the folders that together contain every appended row exactly once, keyed by version name."""
        parts, max_uncovered_version = {}, math.inf
        for name in reversed(self._markers.names()):
            if _parse_version_number(name) <= max_uncovered_version:
                span_file = self.root / name / _COMPACTED / "span.json"
                is_compacted = span_file.exists()
                parts[name] = (
                    self.root / name / _COMPACTED if is_compacted else self.root / name
                )
                max_uncovered_version = _parse_version_number(name) - (
                    span_file.read_json() if is_compacted else 1
                )
        return parts

    def _read_parts(self, parts: Iterable[Location], table: str) -> DataFrame:
        return self.root.spark.read.parquet(*((part / table).path for part in parts))

    def _require_versions(self) -> list[Location]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.root.path}")
        return versions


def _parse_version_number(version_name: str) -> int:
    return int(version_name.partition("-")[0])
