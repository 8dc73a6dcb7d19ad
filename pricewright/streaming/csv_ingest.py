"""Streaming ingestion of CSV lines into a typed table, with a quarantine table and per-file load status."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewright.operators.validation import build_rule_results
from pricewright.session import cached, run_in_parallel
from pricewright.sources.csv_lines import CsvFeed
from pricewright.sources.csv_records import SALE_COLUMNS, apply_schema
from pricewright.storage.location import Location
from pricewright.storage.versions import VersionedFolder
from pricewright.streaming.sinks import append_batches

_COUNT_COLUMNS = ("n_loaded", "n_rejected", "n_blank", "n_priced")
_REJECTED = "_rejected"


@dataclass(frozen=True)
class CsvIngest:
    """Ingests CSV lines, publishing ``rows``, ``quarantine`` and cumulative ``tallies`` atomically per micro-batch.

    ``columns`` maps the headers to load to their types. It must include the target, with a numeric type.
    """

    feed: CsvFeed
    output: VersionedFolder
    columns: Mapping[str, str] = field(default_factory=lambda: SALE_COLUMNS)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        return append_batches(
            lines, self.output, ["rows", "quarantine"], self._write_batch, every
        )

    def rows(self) -> DataFrame:
        """Return the typed rows loaded so far."""
        return self.output.read_appended("rows")

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far for having more fields than their header."""
        return self.output.read_appended("quarantine")

    def status(self) -> DataFrame:
        """Return each file's line counts by outcome, price count and mean, and current validation result."""
        files = self.feed.headers.rows.join(
            self.output.read("tallies"), "source_id", "left"
        ).fillna(0, list(_COUNT_COLUMNS))
        passes_rules = F.array_min(
            build_rule_results(F.col("header"), F.col("n_loaded"), self.feed.rules)[
                "passed"
            ]
        )
        return files.select(
            "source_id",
            *_COUNT_COLUMNS,
            F.try_divide("price_total", "n_priced").alias("mean_price"),
            (passes_rules & (F.col("n_rejected") == 0)).alias("is_valid"),
        )

    def _write_batch(self, lines: DataFrame, version: Location) -> None:
        parallelism = lines.sparkSession.sparkContext.defaultParallelism
        if lines.rdd.getNumPartitions() < parallelism:
            # Small batches have few partitions, and parsing a line costs far more than shuffling it.
            lines = lines.repartition(parallelism, "line_id")
        with cached(self._typed_lines(lines)) as typed_df:
            records = self.feed.records(typed_df, is_parsed=True)
            # Run this write first to populate the cache; concurrent writes would race to parse the same lines.
            (version / "rows").write_table(
                records.filter(F.isnull(_REJECTED)).drop("is_blank", _REJECTED)
            )
            rejected_df = records.filter(F.isnotnull(_REJECTED)).select(
                f"{_REJECTED}.*"
            )
            run_in_parallel(
                lines.sparkSession,
                [
                    lambda: (version / "quarantine").write_table(rejected_df),
                    lambda: (version / "tallies").write_table(self._tallies(typed_df)),
                ],
            )

    def _typed_lines(self, lines: DataFrame) -> DataFrame:
        """Parse each line once for all three outputs. Only rejected lines retain their raw text."""
        rejected_struct = F.when(
            F.col("is_surplus"),
            F.struct("line_id", "source_id", "n_fields", "raw_line"),
        )
        parsed_df = self.feed.parse(lines).withColumn(_REJECTED, rejected_struct)
        return apply_schema(
            parsed_df,
            self.columns,
            keep=["source_id", "is_blank", _REJECTED],
            with_surplus=True,
        )

    def _tallies(self, typed_df: DataFrame) -> DataFrame:
        """Add this batch to the per-file running totals. Null lines are excluded from every count."""
        is_loaded = ~F.col("is_blank") & F.isnull(_REJECTED)
        price = F.when(is_loaded, F.col(self.feed.rules.target.lower()))
        metrics = typed_df.select(
            "source_id",
            is_loaded.cast("int").alias("n_loaded"),
            F.isnotnull(_REJECTED).cast("int").alias("n_rejected"),
            F.col("is_blank").cast("int").alias("n_blank"),
            price.isNotNull().cast("int").alias("n_priced"),
            price.alias("price_total"),
        )
        if self.output.exists():
            metrics = metrics.unionByName(self.output.read("tallies"))
        return metrics.groupBy("source_id").agg(
            *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "price_total"))
        )
