"""Process CSV data stored as a table of raw lines from any number of sources with different schemas.

``sources`` has ``source_id`` and ``header_line``, which is null if the source has no file. ``lines`` has ``line_id``,
``source_id`` and ``raw_line``. Each line is parsed independently against its header, so skewed sources are tolerated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.functions.columns import lookup_by_group
from pricewright.functions.csv_fields import (
    count_fields,
    get_field_by_name,
    is_blank,
    is_missing,
    parse_field,
    parse_number,
    quote,
    split_fields,
)
from pricewright.operators.lookup import LookupTable
from pricewright.operators.profile import PREVIEW_ROWS
from pricewright.operators.ranking import top_k_per_group
from pricewright.operators.reshape import repartition_if_small
from pricewright.operators.selection import column_role
from pricewright.operators.validation import build_rule_results
from pricewright.sources.csv_records import infer_types
from pricewright.spec import DatasetRules
from pricewright.storage.location import Location

# Each exported source adds a partition folder to the output and a header literal to the query plan.
MAX_EXPORTED_SOURCES = 10_000

# A line matching this pattern is data, but Spark's CSV reader treats it as blank unless it is quoted.
_ONLY_CONTROL_CHARACTERS = r"\A[ \t]*+[\x00-\x20]++\z"


@dataclass(frozen=True)
class CsvFeed:
    """Parses, validates and exports a feed's lines using the header of each source file."""

    headers: LookupTable
    rules: DatasetRules = DatasetRules()

    @classmethod
    def of(cls, sources: DataFrame, rules: DatasetRules = DatasetRules()) -> CsvFeed:
        header_lines_df = sources.filter(F.col("header_line").isNotNull()).select(
            "source_id", "header_line"
        )
        header_lookup = LookupTable.of(header_lines_df)
        headers = header_lookup.rows.select(
            "source_id", split_fields(F.col("header_line")).alias("header")
        )
        return cls(LookupTable(headers, header_lookup.is_small), rules)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Inner-join lines to their ``header`` and add ``fields``, ``n_fields``, ``is_blank`` and ``is_surplus``."""
        line = F.col("raw_line")
        return (
            self.headers.join(lines, ["source_id"], "inner")
            .withColumns(
                {
                    "fields": split_fields(line),
                    "n_fields": count_fields(line),
                    "is_blank": is_blank(line),
                }
            )
            .withColumn("is_surplus", F.col("n_fields") > F.size("header"))
        )

    def records(self, lines: DataFrame, is_parsed: bool = False) -> DataFrame:
        """Return the parsed, non-blank lines. Set ``is_parsed`` if ``lines`` is already the output of ``parse``."""
        return (lines if is_parsed else self.parse(lines)).filter(~F.col("is_blank"))

    def infer_schema(self, lines: DataFrame) -> DataFrame:
        """Return ``(source_id, column_no, column_name, data_type, n_missing, column_role)`` for every header field."""
        types_df = infer_types(self.records(repartition_if_small(lines)), ["source_id"])
        names_df = self.headers.rows.select(
            "source_id", F.posexplode("header").alias("position", "column_name")
        )
        return (
            names_df.withColumn("column_no", F.col("position") + 1)
            .join(types_df, ["source_id", "column_no"], "left")
            .fillna({"data_type": "string", "n_missing": 0})
            .select("source_id", "column_no", "column_name", "data_type", "n_missing")
            .withColumn("column_role", column_role(self.rules))
        )

    def validate(self, lines: DataFrame) -> DataFrame:
        """Return ``(source_id, rule_name, observed, passed)`` for every file and rule, without parsing the lines."""
        row_counts_df = (
            lines.filter(~is_blank(F.col("raw_line"))).groupBy("source_id").count()
        )
        results = build_rule_results(
            F.col("header"), F.coalesce("count", F.lit(0)), self.rules
        )
        return self.headers.rows.join(row_counts_df, "source_id", "left").select(
            "source_id", F.inline(results)
        )

    def bad_lines(self, lines: DataFrame) -> DataFrame:
        """Return ``(line_id, source_id, reason, n_fields, raw_line)`` for lines that break loading or training."""
        target = get_field_by_name(F.col("fields"), F.col("header"), self.rules.target)
        reason = (
            F.when(F.col("is_surplus"), "surplus_fields")
            .when(F.col("n_fields") < F.size("header"), "short_line")
            .when(~F.array_contains("header", self.rules.target), None)
            .when(is_missing(F.col("target")), "missing_target")
            .when(parse_number(F.col("target")).isNull(), "text_target")
        )
        # Filter with a generator: a predicate would be pushed down and repeat the field split for each condition.
        exploded_reason = F.expr(
            "explode(IF(fault IS NULL, NULL, array(fault))) AS reason"
        )
        records = (
            self.records(lines).withColumn("target", target).withColumn("fault", reason)
        )
        return records.select(
            "line_id", "source_id", exploded_reason, "n_fields", "raw_line"
        )

    def preview(self, lines: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return ``(source_id, row_no, column_no, column_name, field_text)`` for the first valid lines of each file."""
        valid_df = (
            self.records(lines)
            .filter(~F.col("is_surplus"))
            .select("source_id", "line_id", "raw_line")
        )
        head_df = self.parse(
            top_k_per_group(valid_df, ["source_id"], ["line_id"], n_rows)
        )
        return head_df.select(
            "*", F.posexplode("header").alias("position", "column_name")
        ).select(
            "source_id",
            F.col("place").alias("row_no"),
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            parse_field(F.get("fields", "position"), "string").alias("field_text"),
        )

    def export(self, lines: DataFrame, folder: Location, in_order: bool = True) -> None:
        """Write each source as CSV part files under ``get_export_path``, each starting with the header."""
        writer = self.exported_text(lines, in_order).write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("source_id").text(folder.path)

    def exported_text(self, lines: DataFrame, in_order: bool) -> DataFrame:
        """Return ``(source_id, text)``, with the header prepended to each source's first row in every partition.

        With ``in_order``, lines are range-partitioned so that part files sorted by name preserve line order. Otherwise
        there is no shuffle. In both cases the header is added after the sort, and only to a part file's first line.
        """
        header_line = F.array_join(F.transform("header", quote), ",")
        headers = dict(
            self.headers.rows.select("source_id", header_line).take(
                MAX_EXPORTED_SOURCES + 1
            )
        )
        if len(headers) > MAX_EXPORTED_SOURCES:
            raise DataError(
                f"cannot lay out more than {MAX_EXPORTED_SOURCES} sources as files"
            )
        # Add a placeholder row per source. It sorts first and ensures that even an empty source gets a part file.
        df = lines.filter(F.col("source_id").isin(list(headers))).unionByName(
            self.headers.rows.select("source_id").coalesce(1), allowMissingColumns=True
        )
        df = df.repartitionByRange("source_id", "line_id") if in_order else df
        line = F.col("raw_line")
        escaped_line = F.when(
            line.rlike(_ONLY_CONTROL_CHARACTERS), quote(line)
        ).otherwise(line)
        header = F.when(
            _differs_from_previous("source_id"),
            lookup_by_group("source_id", headers, "string"),
        )
        return df.sortWithinPartitions("source_id", "line_id").select(
            "source_id", F.concat_ws("\n", header, escaped_line).alias("text")
        )


def get_export_path(folder: Location, source_id: int) -> str:
    """Return the path that ``CsvFeed.export`` writes a source to. It does not exist for a source without a file."""
    return (folder / f"source_id={source_id}").path


def _differs_from_previous(column_name: str) -> Column:
    """Flag each partition's first row and rows whose value differs from the previous one, without a window shuffle."""

    def flag_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
            previous = values[-1]

    return F.arrow_udf(flag_changes, "boolean").asNondeterministic()(column_name)
