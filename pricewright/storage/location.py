"""Paths on any file system accessible to Spark, and scratch space in the cluster's shared folder."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark local properties are thread-local; ``run_in_parallel`` propagates them to its worker threads.
_SCOPE_PROPERTY = "pricewright.scratchScope"


@dataclass(frozen=True)
class Location:
    """A file or folder path. Writes fail if the path already exists."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
        rows.write.parquet(self.path, partitionBy=list(partition_by) or None)
        return self.read_table(rows.schema)

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_json(self, document: Any) -> None:
        file_system, path = self.hadoop_handles()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        file_system, path = self.hadoop_handles()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must be on the same file system."""
        if target.exists():
            raise FileExistsError(target.path)
        file_system, path = self.hadoop_handles()
        if not file_system.rename(path, target.hadoop_handles()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def exists(self) -> bool:
        file_system, path = self.hadoop_handles()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self.hadoop_handles()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def file_sizes(self) -> dict[str, int]:
        """Map each file directly in this folder to its size in bytes, skipping files Spark treats as hidden."""
        file_system, path = self.hadoop_handles()
        if not file_system.exists(path):
            raise FileNotFoundError(self.path)
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in file_system.listStatus(path)
            if entry.isFile()
        }
        return {
            name: sizes[name]
            for name in sorted(sizes)
            if not name.startswith(("_", "."))
        }

    def hadoop_handles(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names. Only a session on a single machine may leave it unset."""
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not folder:
        folder = (
            _get_local_temp_folder()
            if is_local_mode(spark)
            else spark.sparkContext.getCheckpointDir()
        )
    if not folder:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return Location(spark, folder)


def new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location in the shared folder, under the active scratch scope if there is one."""
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return (
        Location(spark, scope) if scope else get_shared_folder(spark)
    ) / f"{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared folder, where the data survives executor loss."""
    return new_scratch_location(rows.sparkSession, "stage").write_table(rows)


@contextmanager
def temporary(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a new scratch location and delete it on exit."""
    temp_folder = new_scratch_location(spark, purpose)
    try:
        yield temp_folder
    finally:
        _delete_folder(temp_folder)


@contextmanager
def draft_beside(target: Location) -> Iterator[Location]:
    """Yield a staging location next to ``target``. It is deleted on exit unless the caller moves it into place."""
    staging_folder = Location(
        target.spark, f"{target.path.rstrip('/')}-draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_folder
    finally:
        _delete_folder(staging_folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch data to one folder that is deleted on exit. Results must be written elsewhere."""
    context = spark.sparkContext
    previous_scope = context.getLocalProperty(_SCOPE_PROPERTY)
    with temporary(spark, "scope") as folder:
        context.setLocalProperty(_SCOPE_PROPERTY, folder.path)
        try:
            yield
        finally:
            context.setLocalProperty(_SCOPE_PROPERTY, previous_scope)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit."""
    with temporary(rows.sparkSession, "stage") as folder:
        yield folder.write_table(rows)


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``staged``, but use a checkpoint to preserve partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark).path)
    checkpointed_df = rows.checkpoint()
    checkpoint_folder = Location(
        spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        _delete_folder(checkpoint_folder)


def _delete_folder(folder: Location) -> None:
    file_system, path = folder.hadoop_handles()
    file_system.delete(path, True)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="pricewright-")
