"""Load a folder of delivered CSV files into one typed table, skipping unreadable files."""

from __future__ import annotations

import csv
import gzip
import io
import logging
import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.functions.csv_fields import parse_field
from pricewright.operators.lookup import LookupTable
from pricewright.operators.reshape import create_local_dataframe
from pricewright.session import run_in_parallel
from pricewright.sources.csv_files import (
    FILE_ORDER,
    CsvFile,
    detect_multiline_fields,
    read_header,
    reporting_damage,
)
from pricewright.spec import DatasetRules
from pricewright.storage.location import Location, staged
from pricewright.storage.versions import VersionedFolder

_log = logging.getLogger(__name__)


class _FileInspection(NamedTuple):
    """Result of validating a file: its header if the whole file is readable, otherwise an error message."""

    file_name: str
    header: Sequence[str] | None
    error: str | None


def load_deliveries(
    folder: Location,
    column_types: Mapping[str, str],
    output: VersionedFolder,
    max_in_memory_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Publish the records of all valid files as ``table``, and publish and return a per-file ``report``.

    Files are UTF-8 CSV with a header, gzip-compressed if their name ends in ``.gz``. The table has ``file_name`` plus
    the columns in ``column_types``, which maps names to Spark types; values that cannot be cast become null. The report
    has ``(file_name, outcome, n_rows, error)``. A file is marked ``unreadable`` and contributes no rows if it is empty,
    truncated, corrupt or not UTF-8, is missing a column, or has a record with more fields than its header.

    Files of up to ``max_in_memory_bytes`` are validated in a single job. Each larger file is streamed in its own job.
    """
    inspections = [
        _check_required_columns(item, column_types)
        for item in _inspect_files(folder, max_in_memory_bytes)
    ]
    inspections_df = create_local_dataframe(
        folder.spark,
        inspections,
        "file_name string, header array<string>, error string",
    )
    with staged(
        _parse_files(folder, inspections, column_types)
    ) as parsed_df, output.publish() as version:
        counts_df = parsed_df.groupBy("file_name").agg(
            F.count("*").alias("n"), F.bool_or("_surplus").alias("has_surplus")
        )
        error = F.coalesce(
            "error",
            F.when(F.col("has_surplus"), "a record has more fields than the header"),
        )
        report_df = (version / "report").write_table(
            inspections_df.join(counts_df, "file_name", "left").select(
                "file_name",
                F.when(error.isNull(), "loaded")
                .otherwise("unreadable")
                .alias("outcome"),
                F.when(error.isNull(), F.coalesce("n", F.lit(0))).alias("n_rows"),
                error.alias("error"),
            )
        )
        valid_files = LookupTable.measured(
            report_df.filter("error IS NULL").select("file_name")
        )
        (version / "table").write_table(
            valid_files.join(parsed_df.drop("_surplus"), ["file_name"], "inner")
        )
    for row in report_df.filter("error IS NOT NULL").toLocalIterator():
        _log.warning("%s is unreadable: %s", row.file_name, row.error)
    return report_df


def _inspect_files(folder: Location, max_in_memory_bytes: int) -> list[_FileInspection]:
    sizes = folder.file_sizes()
    small_files = [
        name for name, size in sizes.items() if 0 < size <= max_in_memory_bytes
    ]
    large_file_jobs = [
        partial(_inspect_streaming, folder, name)
        for name, size in sizes.items()
        if size > max_in_memory_bytes
    ]
    return [
        *(
            _FileInspection(name, None, "the file is empty")
            for name, size in sizes.items()
            if not size
        ),
        *(_inspect_in_memory(folder, small_files) if small_files else []),
        *run_in_parallel(
            folder.spark, large_file_jobs, folder.spark.sparkContext.defaultParallelism
        ),
    ]


def _inspect_in_memory(
    folder: Location, file_names: Sequence[str]
) -> list[_FileInspection]:
    """Validate files in a Python UDF, since on a corrupt file Spark's readers fail the job or return partial data."""

    @F.udf("header array<string>, error string", useArrow=False)
    def inspect_content(
        name: str, content: bytes
    ) -> tuple[list[str] | None, str | None]:
        byte_stream = (
            gzip.open(io.BytesIO(content))
            if name.endswith(".gz")
            else io.BytesIO(content)
        )
        try:
            with io.TextIOWrapper(
                byte_stream, encoding="utf-8-sig", newline=""
            ) as text_stream:
                header = next(filter(None, csv.reader(text_stream)), [])
                while text_stream.read(1 << 20):
                    pass
        except (EOFError, OSError, UnicodeError, csv.Error, zlib.error) as error:
            return None, f"{type(error).__name__}: {error}"
        return header, None

    files_df = folder.spark.read.format("binaryFile").load(
        [(folder / name).path for name in file_names]
    )
    name = _file_name_from_uri(F.col("_metadata.file_path"))
    results = files_df.select(name, inspect_content(name, "content")).collect()
    return [_FileInspection(file_name, *result) for file_name, result in results]


def _inspect_streaming(folder: Location, name: str) -> _FileInspection:
    try:
        with reporting_damage():
            detect_multiline_fields(folder.spark, (folder / name).path)
            return _FileInspection(
                name, read_header(folder.spark, (folder / name).path), None
            )
    except DataError as error:
        return _FileInspection(name, None, str(error))


def _check_required_columns(
    inspection: _FileInspection, column_types: Mapping[str, str]
) -> _FileInspection:
    missing = (
        []
        if inspection.error
        else [name for name in column_types if name not in inspection.header]
    )
    return (
        _FileInspection(
            inspection.file_name, None, f"the header lacks {', '.join(missing)}"
        )
        if missing
        else inspection
    )


def _parse_files(
    folder: Location,
    inspections: Sequence[_FileInspection],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Parse the readable files into typed records. Files with the same header are read in a single scan."""
    paths_by_header = defaultdict(list)
    for inspection in inspections:
        if not inspection.error:
            paths_by_header[tuple(inspection.header)].append(
                (folder / inspection.file_name).path
            )

    def read_typed_records(header: Sequence[str]) -> DataFrame:
        records_df = CsvFile.with_header(
            folder.spark,
            paths_by_header[header],
            header,
            DatasetRules(),
            multi_line=True,
        ).records
        columns = [
            _cast_field(F.col("fields")[header.index(name)], dtype).alias(name)
            for name, dtype in column_types.items()
        ]
        file_name = _file_name_from_uri(F.col(FILE_ORDER[0])).alias("file_name")
        return records_df.select(
            file_name, *columns, F.col("is_surplus").alias("_surplus")
        )

    return reduce(
        DataFrame.union,
        map(read_typed_records, list(paths_by_header) or [tuple(column_types)]),
    )


def _cast_field(field: Column, data_type: str) -> Column:
    return parse_field(
        field, "double" if data_type in ("float", "double") else "string"
    ).try_cast(data_type)


def _file_name_from_uri(uri: Column) -> Column:
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )
