"""Long-format report of a completed run: its source, features, row preview and models."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricewright.operators.reshape import create_local_dataframe
from pricewright.plans.price_model_run import RunResult


class _ReportEntry(NamedTuple):
    section: str
    subject: str
    item: str
    label: str | None = None
    figure: float | None = None
    model_figure: float | None = None


def build_run_report(run: RunResult, source_label: str) -> DataFrame:
    """Return the report as ``(section, subject, item, label, figure, model_figure)``, with unused value columns null.

    The sections are ``source`` (row and column counts), ``feature`` (preprocessing details), ``head`` (the fields of
    the first five rows) and ``model`` (score and prediction range). All values come from the run's existing results.
    """
    table_stats = (
        (run.outputs / "profile" / "report").read_table().filter("subject = 'table'")
    )
    sizes = dict(table_stats.select("statistic", "figure").collect())
    entries = [
        *(
            _ReportEntry("source", source_label, item, figure=sizes[item])
            for item in ("rows", "columns")
        ),
        *_features(run, sizes["rows"]),
        *_preview_entries(run),
        *(
            _ReportEntry("model", row.model, item, model_figure=row[item])
            for row in run.prediction_ranges.collect()
            for item in list(row.asDict())[1:]
        ),
    ]
    schema = "section string, subject string, item string, label string, figure double, model_figure double"
    return create_local_dataframe(run.outputs.spark, entries, schema)


def _features(run: RunResult, n_rows: float) -> Iterator[_ReportEntry]:
    spec = run.features
    preparation = run.fitted.preparation
    non_null_counts = dict(
        preparation.encoder.dictionary.rows.groupBy("feature").sum("n").collect()
    )
    for position, (name, prepared_name) in enumerate(
        zip(spec.raw, spec.prepared), start=1
    ):
        subject = run.headers[name]
        yield _ReportEntry("feature", subject, "prepared", prepared_name, position)
        if name in spec.continuous:
            scale = preparation.scaler.scales[name][None]
            yield _ReportEntry("feature", subject, "filled", figure=scale.n_filled)
            yield _ReportEntry("feature", subject, "fill_value", figure=scale.median)
        else:
            classes = preparation.encoder.classes[name][None]
            yield _ReportEntry(
                "feature", subject, "filled", figure=n_rows - non_null_counts[name]
            )
            yield _ReportEntry("feature", subject, "fill_value", label=classes.mode)
            yield _ReportEntry("feature", subject, "classes", figure=classes.n_classes)


def _preview_entries(run: RunResult) -> Iterator[_ReportEntry]:
    for row_number, row in enumerate(run.head.collect(), start=1):
        for name, header in run.headers.items():
            value = str(row[name]).lower() if isinstance(row[name], bool) else row[name]
            if value is None or isinstance(value, str):
                yield _ReportEntry("head", str(row_number), header, label=value)
            else:
                yield _ReportEntry("head", str(row_number), header, figure=float(value))
