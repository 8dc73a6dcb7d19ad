"""Command-line interface: run the training pipeline, score new rows with the best model, or run a built-in query."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pricewright.errors import DataError
from pricewright.plans.price_model_run import run_price_models
from pricewright.plans.training import load_published_models, predict_and_publish
from pricewright.queries import catalog
from pricewright.session import get_session
from pricewright.sources.csv_files import read_csv
from pricewright.spec import DatasetRules
from pricewright.storage.versions import VersionedFolder

# Default training file paths, in search order, and the default output directory.
DEFAULT_CANDIDATES = (
    "./data/train.csv",
    "../data/train.csv",
    "./train.csv",
    "../train.csv",
)
DEFAULT_RESULTS = "./results"

_MAX_DISPLAY_ROWS = 50
_MULTI_LINE_HELP = "whether quoted fields hold line breaks; if this is not stated, one more scan finds out"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataError, FileNotFoundError) as error:
        print(f"pricewright: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="load a CSV file, profile it, train both models and rank them"
    )
    run_parser.add_argument(
        "paths",
        nargs="*",
        default=DEFAULT_CANDIDATES,
        help="candidate files, in order of preference",
    )
    run_parser.add_argument(
        "--results",
        default=DEFAULT_RESULTS,
        help="the folder that receives the outputs",
    )
    run_parser.add_argument(
        "--target", default=DatasetRules.target, help="the column to predict"
    )
    run_parser.add_argument(
        "--id-column",
        default=DatasetRules.id_column,
        help="a column that is never a feature",
    )
    run_parser.add_argument(
        "--multi-line", action=argparse.BooleanOptionalAction, help=_MULTI_LINE_HELP
    )
    run_parser.set_defaults(command=_run)

    score_parser = subparsers.add_parser(
        "score", help="price the rows of a CSV file with the winner of a run"
    )
    score_parser.add_argument("path", help="the file to price")
    score_parser.add_argument(
        "--results", default=DEFAULT_RESULTS, help="the results folder of the run"
    )
    score_parser.add_argument(
        "--output", required=True, help="the folder that receives the predictions"
    )
    score_parser.add_argument(
        "--id-column",
        default=DatasetRules.id_column,
        help="the column that labels each prediction",
    )
    score_parser.add_argument(
        "--multi-line", action=argparse.BooleanOptionalAction, help=_MULTI_LINE_HELP
    )
    score_parser.set_defaults(command=_score)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a sales warehouse"
    )
    query_parser.add_argument(
        "name",
        choices=catalog(),
        metavar="name",
        help="one of those that 'queries' lists",
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; otherwise its start is shown",
    )
    query_parser.add_argument(
        "--state",
        help="for a stream, merge or retraining: the folder in which it resumes",
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _run(options: argparse.Namespace) -> None:
    spark = get_session()
    rules = DatasetRules(options.target, options.id_column)
    run = run_price_models(
        spark,
        options.paths,
        options.results,
        rules,
        multi_line=options.multi_line,
        keep_winner=True,
    )
    results_dir = run.outputs
    print(f"First rows of {run.path}")
    run.head.show()
    print("Profile")
    (results_dir / "profile" / "report").read_table().show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    print(f"Continuous features: {', '.join(run.features.continuous)}")
    print(f"Categorical features: {', '.join(run.features.categorical)}")
    print(f"Prepared as: {', '.join(run.features.prepared)}\n")
    print("Models")
    run.summary.orderBy("place").show(truncate=False)
    run.prediction_ranges.show(truncate=False)
    if (results_dir / "importances").exists():
        (results_dir / "importances").read_table().show(truncate=False)
    print(f"All outputs are in {results_dir.path}")


def _score(options: argparse.Namespace) -> None:
    spark = get_session()
    models = load_published_models(VersionedFolder(spark, options.results))
    spec = models.preparation.spec
    dtypes = dict.fromkeys(
        (options.id_column, *spec.categorical), "string"
    ) | dict.fromkeys(spec.continuous, "double")
    output = VersionedFolder(spark, options.output)
    predict_and_publish(
        read_csv(spark, options.path, dtypes, options.multi_line),
        [options.id_column],
        models,
        output,
    )
    print(f"The predictions are in {(output.current() / 'predictions').path}")


def _query(options: argparse.Namespace) -> None:
    query = catalog()[options.name]
    if options.state and "state_dir" not in inspect.signature(query).parameters:
        raise DataError(f"{options.name} keeps no state")
    result_df = query(
        get_session(),
        options.data_dir,
        **({"state_dir": options.state} if options.state else {}),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:28}{query.__doc__}")
