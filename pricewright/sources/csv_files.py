"""Read CSV files with a header line, infer their schemas and select the first valid candidate.

A path is a single file or a folder of part files that share the same header. Spark's CSV reader splits the lines,
but every field is read as a string: Spark's schema inference supports only one null marker, so a single ``NA`` would
turn a numeric column into a string column and change its role.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricewright.errors import DataError
from pricewright.functions.columns import column, array_literal
from pricewright.functions.csv_fields import (
    BOOLEAN,
    FRACTION,
    INTEGER,
    TEXT,
    closes_quoted_field,
    infer_column_type,
    count_fields,
    infer_field_type_flag,
    is_blank,
    opens_quoted_field,
    parse_field,
    split_fields,
)
from pricewright.operators.ranking import add_positions_from_runs
from pricewright.operators.reshape import create_local_dataframe
from pricewright.operators.validation import check_rules
from pricewright.sources.csv_records import infer_types
from pricewright.spec import DatasetRules
from pricewright.storage.location import Location, draft_beside

# Metadata columns that record a row's source position: its part file, input split and order within the split.
FILE_ORDER = ("_part", "_split", "_serial")
ROW_NUMBER = "_row_no"

_log = logging.getLogger(__name__)

_MALFORMED = "_malformed_line"
# A line with more fields than this fails the entire Spark read instead of being flagged as malformed.
_MAX_FIELDS = 1_000_000
# Sample size that is large enough to identify most string columns.
_OPENING_ROWS = 1_000
# Inferring all types needs a larger sample, since one missing value changes the type of an integer or boolean column.
_GUESSING_ROWS = 10_000
_KIND_BY_TYPE = {"long": INTEGER, "double": FRACTION, "boolean": BOOLEAN}
_READ_FAILURE = re.compile(r"\[FAILED_READ_FILE[^\n]*")
_OUTCOME_BY_RULE = {
    "has_target": "no_target",
    "enough_rows": "too_few_rows",
    "enough_columns": "too_few_columns",
}


@dataclass(frozen=True)
class CsvFile:
    """An opened CSV file. ``names`` holds the header names, renamed only where they would be ambiguous to Spark."""

    header: tuple[str, ...]
    names: tuple[str, ...]
    records: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        rules: DatasetRules = DatasetRules(),
        multi_line: bool | None = None,
    ) -> CsvFile:
        """Open a CSV file and read its header.

        ``multi_line`` indicates whether quoted fields contain line breaks; if unset, ``detect_multiline_fields``
        determines it. A multiline file is not splittable, so each part file is read by a single task.
        """
        header = read_header(spark, path)
        multi_line = (
            detect_multiline_fields(spark, path) if multi_line is None else multi_line
        )
        return cls.with_header(spark, [path], header, rules, multi_line)

    @classmethod
    def with_header(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        header: Sequence[str],
        rules: DatasetRules,
        multi_line: bool,
    ) -> CsvFile:
        """Open files that are known to share the given header as a single ``CsvFile``."""
        header, names = tuple(header), _deduplicate_column_names(header, rules)
        raw_df = spark.read.options(columnPruning=False).csv(
            list(paths),
            schema=StructType(
                [StructField(name, StringType()) for name in (*names, _MALFORMED)]
            ),
            header=True,
            escape='"',
            charToEscapeQuoteEscaping='"',
            multiLine=multi_line,
            maxColumns=_MAX_FIELDS,
            columnNameOfCorruptRecord=_MALFORMED,
        )
        # The corrupt record column is set only for lines with too few or too many fields. Spark rejects queries that
        # reference only that column, so the width is derived from the fields in a way the optimizer cannot fold.
        fields = F.array(*map(column, names))
        malformed = F.col(_MALFORMED)
        is_surplus = malformed.isNotNull() & (
            count_fields(malformed) > F.size(F.reverse(fields))
        )
        order_cols = (
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        )
        if multi_line:
            # The reader skips lines of only spaces and tabs in single-line mode, but not in multiline mode.
            has_one_field = F.size(F.array_compact(fields)) == 1
            raw_df = raw_df.filter(
                ~(
                    malformed.isNotNull()
                    & has_one_field
                    & F.coalesce(is_blank(fields[0]), F.lit(False))
                )
            )
        records = raw_df.select(
            array_literal(header, "string").alias("header"),
            fields.alias("fields"),
            is_surplus.alias("is_surplus"),
            *(value.alias(name) for name, value in zip(FILE_ORDER, order_cols)),
        )
        return cls(header, names, records)

    @property
    def repeats(self) -> list[str]:
        """The columns whose header name exactly duplicates an earlier one."""
        return [
            name
            for position, name in enumerate(self.names)
            if self.header[position] in self.header[:position]
        ]

    def count_rows(self) -> int:
        """Count the data rows. Raises ``DataError`` if any row has more fields than the header."""
        return _check_row_count(
            *self.records.agg(F.count("*"), F.count_if("is_surplus")).first()
        )

    def infer(self) -> TypedCsv:
        """Infer each column's type from all its values, counting and validating rows like ``count_rows`` in that scan.

        A string column can never widen to another type, so the full scan skips columns that a sample of the first
        rows has already identified as strings.
        """
        column_stats = sorted(infer_types(self.records.limit(_OPENING_ROWS)).collect())
        if not column_stats:
            return TypedCsv(self, ("string",) * len(self.names), 0)
        types = {
            position: stats.data_type for position, stats in enumerate(column_stats)
        }
        if column_stats[0].n_rows == _OPENING_ROWS:
            # At least one column is needed to count the rows.
            unresolved = [
                position
                for position, data_type in types.items()
                if data_type != "string"
            ] or [0]
            header = array_literal(
                [self.header[position] for position in unresolved], "string"
            )
            fields = F.expr(
                f"array({', '.join(f'fields[{position}]' for position in unresolved)})"
            )
            column_stats = sorted(
                infer_types(
                    self.records.withColumns({"header": header, "fields": fields})
                ).collect()
            )
            types |= {
                position: stats.data_type
                for position, stats in zip(unresolved, column_stats, strict=True)
            }
        n_rows = _check_row_count(column_stats[0].n_rows, column_stats[0].n_surplus)
        return TypedCsv(self, tuple(types.values()), n_rows)

    def store(self, target: Location) -> DataFrame:
        """Write the rows to ``target`` with the types that ``infer`` would produce, and return the stored table.

        A single scan writes the rows with types sampled from the first rows while inferring the actual types from
        every field. The file is parsed and written again only if the two differ.
        """
        sample_df = (
            self.records.coalesce(1).limit(_GUESSING_ROWS).filter(~F.col("is_surplus"))
        )
        sampled_types = replace(self, records=sample_df).infer().types
        with draft_beside(target) as staging:
            typed_csv = self._infer_while_writing(sampled_types, staging)
            df = typed_csv.rows.drop(*FILE_ORDER)
            if typed_csv.types != sampled_types:
                _log.info(
                    "%s: later rows changed the type of a column, so the table is written again",
                    target.path,
                )
                return target.write_table(df)
            staging.move_to(target)
        return target.read_table(df.schema)

    def with_types(self, types: Mapping[str, str]) -> DataFrame:
        """Select the named columns with the given types. A line with extra fields fails the job that reads it."""
        missing_columns = [name for name in types if name not in self.header]
        if missing_columns:
            raise DataError(f"the header lacks {', '.join(missing_columns)}")
        is_valid = F.assert_true(
            ~F.col("is_surplus"), "a line has more fields than the header"
        ).isNull()
        return self.records.filter(is_valid).select(
            [
                parse_field(
                    F.col("fields")[self.header.index(name)], types[name]
                ).alias(name)
                for name in types
            ]
        )

    def _infer_while_writing(
        self, sampled_types: Sequence[str], staging: Location
    ) -> TypedCsv:
        """Write the rows to ``staging`` with the sampled types, and return the types inferred from all rows."""
        value_cols, known_flags = {}, []
        # Every task serializes the observed expressions with its result, so keep them small.
        metric_exprs = ["count(*) AS n_rows", "count_if(is_surplus) AS n_surplus"]
        for position, data_type in enumerate(sampled_types):
            name = f"value_{position}"
            value_cols[name] = parse_field(F.col("fields")[position], data_type)
            if data_type == "string":
                known_flags.append(F.lit(TEXT))
            else:
                # Only a field that parses to null can change the type of its column.
                known_flags.append(F.when(F.isnotnull(name), _KIND_BY_TYPE[data_type]))
                metric_exprs.append(f"bit_or(kinds[{position}]) AS {name}")
        type_flags = F.zip_with(
            "fields",
            F.array(known_flags),
            lambda field, flag: F.coalesce(flag, infer_field_type_flag(field)),
        )
        parsed_df = self.records.withColumns(value_cols).select(
            *value_cols, type_flags.alias("kinds"), "is_surplus"
        )
        observation = Observation()
        staging.write_table(
            parsed_df.observe(observation, *map(F.expr, metric_exprs))
            .select(*value_cols)
            .toDF(*self.names)
        )
        metrics = observation.get
        flags_df = create_local_dataframe(
            staging.spark,
            [(metrics.get(name, TEXT),) for name in value_cols],
            "kinds int",
        )
        types = tuple(
            row[0]
            for row in flags_df.select(infer_column_type(F.col("kinds"))).collect()
        )
        return TypedCsv(
            self, types, _check_row_count(metrics["n_rows"], metrics["n_surplus"])
        )


@dataclass(frozen=True)
class TypedCsv:
    """A CSV file in which every field is known to match its column's type."""

    file: CsvFile
    types: tuple[str, ...]
    n_rows: int

    @cached_property
    def rows(self) -> DataFrame:
        """The typed columns, followed by the ``FILE_ORDER`` columns."""
        columns = [
            parse_field(F.col("fields")[position], "string").cast(data_type).alias(name)
            for position, (name, data_type) in enumerate(
                zip(self.file.names, self.types)
            )
        ]
        return self.file.records.select(*columns, *FILE_ORDER)


class LoadAttempt(NamedTuple):
    """The outcome of loading one candidate file. Row and column counts are set only if it could be parsed."""

    path: str
    outcome: str
    n_rows: int | None = None
    n_columns: int | None = None


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multi_line: bool | None = None,
    store_at: Location | None = None,
) -> DataFrame:
    """Read a CSV file into ``long``, ``double``, ``boolean`` and ``string`` columns, with missing values as null.

    By default, types are inferred from every field, which requires a scan. Pass ``types`` to specify the columns to
    read and their types instead. In both cases, a line with more fields than the header fails the read. Setting
    ``multi_line`` skips the scan that detects line breaks in quoted fields.

    If ``store_at`` is set, the table is written there and the stored copy is returned. Types are then inferred during
    the write; see ``CsvFile.store``.
    """
    file = CsvFile.open(spark, path, multi_line=multi_line)
    if store_at is not None:
        return (
            file.store(store_at)
            if types is None
            else store_at.write_table(file.with_types(types))
        )
    return (
        file.infer().rows.drop(*FILE_ORDER) if types is None else file.with_types(types)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of UTF-8 part files, each with a header. Strings round-trip through ``read_csv`` unchanged."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        quoteAll=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def load_first_valid_csv(
    spark: SparkSession,
    paths: Sequence[str],
    rules: DatasetRules = DatasetRules(),
    multi_line: bool | None = None,
) -> tuple[TypedCsv | None, list[LoadAttempt]]:
    """Return the first candidate that exists, parses and passes validation, if any, and each candidate's outcome.

    Outcomes are ``absent``, ``unparsable``, ``no_target``, ``too_few_rows``, ``too_few_columns``, ``loaded`` and
    ``not_tried``. A truncated, corrupt or non-UTF-8 file is ``unparsable``. Each candidate is parsed once, for both
    validation and type inference.
    """
    attempts = []
    for position, path in enumerate(paths):
        typed_csv, attempt = _try_load_candidate(spark, path, rules, multi_line)
        attempts.append(attempt)
        _log.info("%s: %s", path, attempt.outcome)
        if typed_csv is not None:
            return typed_csv, attempts + [
                LoadAttempt(skipped, "not_tried") for skipped in paths[position + 1 :]
            ]
    return None, attempts


def with_row_numbers(stored_df: DataFrame) -> DataFrame:
    """Replace ``FILE_ORDER`` with a zero-based ``ROW_NUMBER`` in a stored copy of ``TypedCsv.rows``.

    A file may have no unique key. The row number provides one that does not depend on how the file was split.
    """
    *split_cols, serial_col = FILE_ORDER
    return add_positions_from_runs(
        stored_df, [], split_cols, serial_col, ROW_NUMBER
    ).drop(*FILE_ORDER)


def detect_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted field spans multiple lines. Raises ``DataError`` if the file is not valid UTF-8.

    An unclosed quote logs a warning and is treated as a stray character that corrupts only its own line.
    """
    line = F.col("value")
    conditions = (
        opens_quoted_field(line),
        closes_quoted_field(line),
        ~F.is_valid_utf8(line),
    )
    n_opening, n_closing, n_invalid_utf8 = (
        spark.read.text(path).agg(*map(F.count_if, conditions)).first()
    )
    if n_invalid_utf8:
        raise DataError(f"{n_invalid_utf8} lines of {path} are not UTF-8")
    if n_opening > n_closing:
        _log.warning(
            "%s: %d quoted fields are never closed", path, n_opening - n_closing
        )
    if n_opening and n_closing:
        _log.warning(
            "%s: quoted fields hold line breaks, so it is read as multi_line, one task to a part",
            path,
        )
    return bool(n_opening and n_closing)


@contextmanager
def reporting_damage() -> Iterator[None]:
    """Convert file read failures to ``DataError``. Other errors, such as cluster failures, propagate unchanged."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if failure := _READ_FAILURE.search(str(error)):
            raise DataError(failure[0]) from error
        raise


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the fields of the first non-blank line."""
    try:
        lines = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(path) from error
        raise
    first_split_df = lines.filter(
        (F.col("_metadata.file_block_start") == 0) & ~is_blank(F.col("value"))
    )
    header_row = first_split_df.select(split_fields(F.col("value"))).first()
    if header_row is None:
        raise DataError(f"{path} has no header line")
    return tuple(header_row[0])


def _deduplicate_column_names(
    header: Sequence[str], rules: DatasetRules
) -> tuple[str, ...]:
    """Add numeric suffixes to duplicate names, ignoring case as Spark does. Names listed in ``rules`` take priority."""
    priority_names = {
        rules.target,
        rules.id_column,
        *rules.preferred_continuous,
        *rules.preferred_categorical,
    }
    used_names = {"_metadata", _MALFORMED, ROW_NUMBER, *FILE_ORDER}
    names = {}
    for position in sorted(
        range(len(header)), key=lambda position: header[position] not in priority_names
    ):
        base_name = header[position] or f"Unnamed: {position}"
        name, suffix = base_name, 0
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        used_names.add(name.lower())
        names[position] = name
    return tuple(names[position] for position in range(len(header)))


def _check_row_count(n_rows: int, n_surplus: int) -> int:
    if n_surplus:
        raise DataError(
            f"{n_surplus} of {n_rows} lines have more fields than the header"
        )
    return n_rows


def _try_load_candidate(
    spark: SparkSession, path: str, rules: DatasetRules, multi_line: bool | None
) -> tuple[TypedCsv | None, LoadAttempt]:
    try:
        with reporting_damage():
            file = CsvFile.open(spark, path, rules, multi_line)
            # Skip type inference if the header alone already fails validation.
            typed_csv = (
                file.infer()
                if _get_validation_outcome(file.header, rules.rows_above + 1, rules)
                == "loaded"
                else None
            )
            n_rows = typed_csv.n_rows if typed_csv else file.count_rows()
    except FileNotFoundError:
        return None, LoadAttempt(path, "absent")
    except DataError as error:
        _log.warning("%s: %s", path, error)
        return None, LoadAttempt(path, "unparsable")
    outcome = _get_validation_outcome(file.header, n_rows, rules)
    return typed_csv if outcome == "loaded" else None, LoadAttempt(
        path, outcome, n_rows, len(file.header)
    )


def _get_validation_outcome(
    header: Sequence[str], n_rows: int, rules: DatasetRules
) -> str:
    results = check_rules(int(rules.target in header), n_rows, len(header), rules)
    return next(
        (_OUTCOME_BY_RULE[rule.rule_name] for rule in results if not rule.passed),
        "loaded",
    )
