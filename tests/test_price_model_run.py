"""End-to-end tests for the price model job and the CLI. The files these tests write contain synthetic data."""

import math
from pathlib import Path

import numpy as np
import pytest

from pricewright import DataError, VersionedFolder, run_price_models
from pricewright.cli import main
from pricewright.models import FOREST, LINEAR, LeastSquares, RandomForest
from pricewright.plans.run_report import build_run_report
from pricewright.queries import catalog
from pricewright.queries.ingest import price_model_run
from pricewright.queries.ingest_sql import LOAD_FIRST_VALID, READ_CSV
from tests.support import compute_rmsle, sql, collect_tuples, values

FAST_MODELS = {LINEAR: LeastSquares(), FOREST: RandomForest(trees=4, max_depth=5)}
HEADER = 'Id,Cooled,"Lot, sq.ft",GrLivArea,Style,Neighborhood,p,q,r,s,SalePrice'


class FailingModel:
    def fit(self, df, features, target, key):
        raise OSError("power cut")


def write_sales(path, price_fn, header=HEADER):
    """Write a 1,010-row CSV with duplicate ids and duplicate rows. Every 101st row has a missing price."""
    lines = [header]
    for i in range(1010):
        area, district = 1000 + i % 50 * 20, i % 3
        price = "NA" if i % 101 == 100 else price_fn(area, district)
        lines.append(
            f"{i % 25},true,{i % 7 or 'NA'},{area},s{i % 2},n{district},1,1,1,1,{price}"
        )
    path.write_text("\n".join(lines))
    return str(path)


def dear_middle_district(area, district):
    return area * (300 if district == 1 else 100)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_query_trains_on_first_valid_source(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loaded_sql = f"({READ_CSV}) JOIN ({LOAD_FIRST_VALID}) USING (source_id) WHERE outcome = 'loaded' GROUP BY ALL"
    counts = sql(
        data_dir, f"SELECT source_id, count(*), count(saleprice) FROM {loaded_sql}"
    )
    ((source_id, n_rows, n_priced),) = counts.fetchall()
    n_test = math.ceil(n_priced / 5)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("*"))
    first, second = price_model_run(spark, data_dir).orderBy("place").collect()
    new_files = [
        path.relative_to(checkpoint_dir)
        for path in set(checkpoint_dir.rglob("*")) - paths_before
        if path.is_file()
    ]
    assert {path.parts[0] for path in new_files} == {"results"}
    assert (
        first[1:5]
        == second[1:5]
        == (source_id, n_priced - n_test, n_test, n_rows - n_priced)
    )
    assert (first.place, second.place, second.top_feature) == (1, 2, None)
    if folder == "medium_dir":
        assert (first.model, first.top_feature) == (FOREST, "GrLivArea_scaled")
        assert first.rmsle <= 0.25 < second.rmsle


def test_rerun_replaces_all_outputs_after_failed_run(spark, tmp_path):
    results_dir = str(tmp_path / "results")
    results = VersionedFolder(spark, results_dir)
    path = write_sales(tmp_path / "train.csv", dear_middle_district)
    run = run_price_models(
        spark, [str(tmp_path / "absent.csv"), path], results_dir, regressors=FAST_MODELS
    )
    assert run.path == path
    assert collect_tuples(run.summary.drop("rmsle").orderBy("place")) == [
        (FOREST, 800, 200, 10, 1, "Neighborhood_encoded"),
        (LINEAR, 800, 200, 10, 2, None),
    ]
    for model, pdf in results.read("predictions").toPandas().groupby("model"):
        reported_rmsle = run.summary.where(run.summary.model == model).first().rmsle
        assert (len(pdf), np.round(compute_rmsle(pdf.prediction, pdf.actual), 2)) == (
            200,
            reported_rmsle,
        )
    assert values(results.read("profile/head"), "Id") == [0, 1, 2, 3, 4]
    assert values(
        results.read("profile/report").where("subject = 'table'"), "figure"
    ) == [1010, 11]
    assert "Lot, sq.ft_scaled" in values(results.read("importances"), "feature")

    published_version = results.current()
    write_sales(tmp_path / "train.csv", lambda area, district: area * 100)
    with pytest.raises(OSError, match="power cut"):
        run_price_models(
            spark, [path], results_dir, regressors={"doomed": FailingModel()}
        )
    assert results.current() == published_version

    rerun = run_price_models(spark, [path], results_dir, regressors=FAST_MODELS)
    assert collect_tuples(
        rerun.summary.orderBy("place").select("model", "top_feature")
    ) == [(LINEAR, None), (FOREST, None)]
    assert results.current().names() == [
        "candidates.json",
        "comparison",
        "predictions",
        "profile",
        "table",
    ]


def test_run_report_summarizes_source_features_and_models(spark, tmp_path):
    path = write_sales(tmp_path / "train.csv", lambda area, district: area * 100)
    run = run_price_models(
        spark, [path], str(tmp_path / "results"), regressors={LINEAR: LeastSquares()}
    )
    assert run.features.raw == ("GrLivArea", "Lot, sq.ft", "Neighborhood", "Style")
    report = {row[:3]: row[3:] for row in build_run_report(run, "train").collect()}
    expected = {
        ("source", "train", "rows"): (None, 1010, None),
        ("feature", "Lot, sq.ft", "prepared"): ("Lot, sq.ft_scaled", 2, None),
        ("feature", "Lot, sq.ft", "filled"): (None, 145, None),
        ("feature", "Lot, sq.ft", "fill_value"): (None, 3, None),
        ("feature", "Style", "filled"): (None, 0, None),
        ("feature", "Style", "fill_value"): ("s0", None, None),
        ("feature", "Neighborhood", "classes"): (None, 3, None),
        ("head", "1", "Lot, sq.ft"): (None, None, None),
        ("head", "2", "Cooled"): ("true", None, None),
        ("head", "5", "SalePrice"): (None, 108_000, None),
        ("model", LINEAR, "rmsle"): (None, None, 0),
        ("model", LINEAR, "max_prediction"): (None, None, pytest.approx(198_000)),
    }
    assert {key: report[key] for key in expected} == expected
    assert len(report) == 2 + 14 + 5 * 11 + 4


def test_invalid_input_raises_data_error_with_reason(spark, tmp_path):
    paths_by_reason = {
        "no_target": write_sales(
            tmp_path / "a.csv", dear_middle_district, HEADER.lower()
        ),
        "must be a numeric column": write_sales(
            tmp_path / "b.csv", lambda area, district: f"${area}"
        ),
        "features are needed": write_sales(
            tmp_path / "c.csv", dear_middle_district, HEADER.replace("Style", "Id")
        ),
    }
    for reason, path in paths_by_reason.items():
        with pytest.raises(DataError, match=reason):
            run_price_models(spark, [path], str(tmp_path / "results"))
    assert not (tmp_path / "results").exists()


def test_cli_runs_job_and_scores_new_rows_with_best_model(spark, tmp_path, capsys):
    results_dir = str(tmp_path / "results")
    output_dir = str(tmp_path / "prices")
    assert (
        main(
            [
                "run",
                write_sales(tmp_path / "train.csv", dear_middle_district),
                "--results",
                results_dir,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            FOREST,
            "|Cooled|",
            "Categorical features: Neighborhood, Style",
            "max_prediction",
        )
    )

    (tmp_path / "new.csv").write_text(
        'Neighborhood,Style,GrLivArea,"Lot, sq.ft",Id\nn1,s0,1500,,A\nn2,odd,1500,3,B\n'
    )
    assert (
        main(
            [
                "score",
                str(tmp_path / "new.csv"),
                "--results",
                results_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert sorted(
        collect_tuples(VersionedFolder(spark, output_dir).read("predictions"))
    ) == [
        ("A", pytest.approx(450_000, rel=0.03), False, False),
        ("B", pytest.approx(150_000, rel=0.03), False, True),
    ]


def test_cli_reports_invalid_input_and_runs_queries(spark, small_dir, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                str(tmp_path / "absent.csv"),
                "--results",
                str(tmp_path / "results"),
            ]
        )
        == 1
    )
    assert "absent.csv: absent" in capsys.readouterr().err
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog())
    assert (
        main(["query", "null_counts", small_dir, "--output", str(tmp_path / "counts")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 23
