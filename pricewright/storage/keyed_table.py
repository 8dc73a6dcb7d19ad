"""A merge-on-read table with one row per key, supporting upserts without a full rewrite each time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.lookup import fits_broadcast
from pricewright.session import cached
from pricewright.storage.location import Location
from pricewright.storage.versions import VersionedFolder


class KeyedTable:
    """A base table plus the deltas merged since it was written.

    ``combine`` reduces rows to one per key and preserves their columns. It must be associative and commutative,
    such as selecting the latest record or summing counts. Keys must be non-null.

    Each merge writes only a delta. After ``max_changes`` deltas, the next merge compacts them into a new base.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        max_changes: int = 16,
    ) -> None:
        self.folder = folder
        self._keys = list(keys)
        self._combine = combine
        self._max_changes = max_changes

    def exists(self) -> bool:
        return self.folder.exists()

    def replace(self, df: DataFrame, version_number: int | None = None) -> None:
        """Replace the table's contents with ``df``, which must have unique keys."""
        with self.folder.publish(version_number) as version:
            (version / "base").write_table(df)
        # Retain the previous base and its deltas for in-flight readers.
        self.folder.retire(keep=self._max_changes + 2)

    def merge(self, df: DataFrame, version_number: int | None = None) -> None:
        """Atomically upsert ``df`` into the table."""
        delta_df = self._combine(df)
        parts = self._live_parts()
        if not parts:
            self.replace(delta_df, version_number)
        elif len(parts) > self._max_changes:
            with cached(delta_df):
                self.replace(
                    self._resolve(*self._read_parts(parts), delta_df), version_number
                )
        else:
            with self.folder.publish(version_number) as version:
                (version / "changes").write_table(delta_df)

    def read(self) -> DataFrame:
        """Read the table as of its last completed merge."""
        parts = self._live_parts()
        if not parts:
            raise FileNotFoundError(f"there is no table in {self.folder.root.path}")
        return self._resolve(*self._read_parts(parts))

    def _live_parts(self) -> list[Location]:
        """Return the location of the latest base, followed by those of the deltas written after it."""
        deltas: list[Location] = []
        for version in reversed(self.folder.versions()):
            if (version / "base").exists():
                return [version / "base", *deltas]
            deltas.append(version / "changes")
        return []

    @staticmethod
    def _read_parts(parts: Sequence[Location]) -> list[DataFrame]:
        base_df = parts[0].read_table()
        return [base_df, *(part.read_table(base_df.schema) for part in parts[1:])]

    def _resolve(self, base_df: DataFrame, *deltas: DataFrame) -> DataFrame:
        """Apply the deltas to the base. If the changed keys can be broadcast, only their rows are shuffled."""
        if not deltas:
            return base_df
        delta_df = reduce(DataFrame.unionByName, deltas)
        changed_keys = delta_df.select(self._keys)
        if not fits_broadcast(changed_keys):
            return self._combine(base_df.unionByName(delta_df)).select(base_df.columns)
        matched_df = base_df.join(F.broadcast(changed_keys), self._keys, "left_semi")
        unmatched_df = base_df.join(F.broadcast(changed_keys), self._keys, "left_anti")
        return unmatched_df.unionByName(
            self._combine(matched_df.unionByName(delta_df))
        ).select(base_df.columns)
