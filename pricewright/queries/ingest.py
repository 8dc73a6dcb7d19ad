"""Queries over the candidate CSV files, from previewing them to running the full pipeline on the first valid one."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.operators.reshape import create_local_dataframe
from pricewright.operators.selection import select_features_per_dataset
from pricewright.plans import loading
from pricewright.plans.price_model_run import RunResult, run_price_models
from pricewright.plans.run_report import build_run_report
from pricewright.queries.warehouse import get_results_folder
from pricewright.session import run_in_parallel
from pricewright.sources.csv_files import CsvFile
from pricewright.sources.csv_lines import MAX_EXPORTED_SOURCES, CsvFeed, get_export_path
from pricewright.sources.csv_records import SALE_COLUMNS, apply_schema
from pricewright.sources.tables import read_table
from pricewright.storage.location import temporary


class _CandidateFile(NamedTuple):
    source_id: int
    label: str
    exists: bool
    path: str


def price_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the first valid file, and return each model's row counts, score and rank."""
    selected_file, run = _run_pipeline(spark, data_dir, "price_model_run")
    source_id = F.lit(selected_file.source_id).cast("long").alias("source_id")
    return run.summary.select("model", source_id, *run.summary.columns[1:])


def price_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, and report its source file, row preview, features, scores and prediction ranges."""
    selected_file, run = _run_pipeline(spark, data_dir, "price_run_report")
    return build_run_report(run, selected_file.label)


def load_first_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and save the first file that exists, parses and passes validation, and return every candidate's outcome."""
    output = get_results_folder(spark, data_dir, "load_first_valid")
    with _export_candidate_files(spark, data_dir, in_order=False) as candidates:
        attempts = loading.load_first_valid(
            spark,
            [candidate.path for candidate in candidates],
            output,
            multi_line=False,
        )
    return create_local_dataframe(
        spark,
        [
            (
                candidate.source_id,
                candidate.label,
                attempt.outcome,
                attempt.n_rows,
                attempt.n_columns,
            )
            for candidate, attempt in zip(candidates, attempts, strict=True)
        ],
        "source_id long, file_path string, outcome string, n_rows long, n_columns int",
    )


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files into one typed sales table, regardless of their column order."""

    def read_records(candidate: _CandidateFile) -> DataFrame:
        source_id = F.lit(candidate.source_id).cast("long").alias("source_id")
        records = CsvFile.open(spark, candidate.path, multi_line=False).records
        return records.select(source_id, "header", "fields", "is_surplus")

    empty_df = create_local_dataframe(
        spark,
        [],
        "source_id long, header array<string>, fields array<string>, is_surplus boolean",
    )
    output = get_results_folder(spark, data_dir, "read_csv")
    with _export_candidate_files(
        spark, data_dir, in_order=False
    ) as candidates, output.publish() as version:
        file_dfs = run_in_parallel(
            spark,
            [
                partial(read_records, candidate)
                for candidate in candidates
                if candidate.exists
            ],
        )
        sales = apply_schema(
            reduce(DataFrame.union, file_dfs, empty_df),
            SALE_COLUMNS,
            keep=["source_id"],
        )
        return (version / "sales").write_table(sales)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and modelling role of every column in each file, using all of its values."""
    feed, lines = _load_csv_feed(spark, data_dir)
    return feed.infer_schema(lines)


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that would break loading or training, with a reason for each."""
    feed, lines = _load_csv_feed(spark, data_dir)
    with get_results_folder(spark, data_dir, "csv_bad_lines").publish() as version:
        return (version / "quarantine").write_table(feed.bad_lines(lines))


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's result for each of the three validation rules."""
    feed, lines = _load_csv_feed(spark, data_dir)
    return feed.validate(lines)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two continuous and two categorical model features for each file."""
    feed, lines = _load_csv_feed(spark, data_dir)
    return select_features_per_dataset(
        feed.infer_schema(lines), feed.rules, by=["source_id"]
    )


def head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the first five rows of each file."""
    feed, lines = _load_csv_feed(spark, data_dir)
    return feed.preview(lines)


def _load_csv_feed(spark: SparkSession, data_dir: str) -> tuple[CsvFeed, DataFrame]:
    return CsvFeed.of(read_table(spark, data_dir, "csv_sources")), read_table(
        spark, data_dir, "csv_lines"
    )


def _run_pipeline(
    spark: SparkSession, data_dir: str, query: str
) -> tuple[_CandidateFile, RunResult]:
    results_dir = get_results_folder(spark, data_dir, query).root.path
    with _export_candidate_files(spark, data_dir, in_order=True) as candidates:
        run = run_price_models(
            spark,
            [candidate.path for candidate in candidates],
            results_dir,
            multi_line=False,
        )
    return (
        next(candidate for candidate in candidates if candidate.path == run.path),
        run,
    )


@contextmanager
def _export_candidate_files(
    spark: SparkSession, data_dir: str, in_order: bool
) -> Iterator[list[_CandidateFile]]:
    """Export the sources to temporary CSV files and yield the candidates in priority order.

    The files exist only inside the context. No field contains a line break.
    """
    sources_df = read_table(spark, data_dir, "csv_sources").selectExpr(
        "source_id", "file_path", "header_line IS NOT NULL"
    )
    sources = sources_df.take(MAX_EXPORTED_SOURCES + 1)
    if len(sources) > MAX_EXPORTED_SOURCES:
        raise DataError(f"cannot try more than {MAX_EXPORTED_SOURCES} candidate files")
    feed, lines = _load_csv_feed(spark, data_dir)
    with temporary(spark, "csv") as folder:
        feed.export(lines, folder, in_order)
        yield [
            _CandidateFile(*source, get_export_path(folder, source.source_id))
            for source in sorted(sources)
        ]
