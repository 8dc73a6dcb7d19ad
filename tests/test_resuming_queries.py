"""Check that stateful queries resume from their saved state when rerun with the same state directory."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from pricewright.cli import main
from pricewright.plans.promotion import ModelRegistry
from pricewright.queries import catalog, streams_sql, upkeep, upkeep_sql
from pricewright.sources.tables import SCHEMAS
from tests import odd_warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sql,
    collect_tuples,
    write_rows,
)

ROWS = odd_warehouse.generate_tables()
SOURCE_TABLES = {
    "stream_load_csv": "csv_lines",
    "stream_score_listings": "listings",
    "stream_current_listings": "listings",
    "stream_feature_monitor": "listings",
    "stream_unseen_categories": "listings",
    "stream_weekly_rmsle": "estimates",
    "stream_linear_refit": "houses",
}


def write_part_file(folder, table_name, part_name, rows):
    write_rows(
        folder / f"{table_name}.parquet" / f"{part_name}.parquet",
        StructType.fromDDL(SCHEMAS[table_name]),
        rows,
    )


def in_two_calls(spark, folder, query, feed):
    """Run the query after writing each half of the source table `feed` and return the second result.

    The first file is truncated between runs, so a query that reprocessed it would lose rows.
    """
    for table_name, rows in ROWS.items():
        write_part_file(
            folder, table_name, "first", rows[::2] if table_name == feed else rows
        )
    query(spark, str(folder), state_dir=str(folder / "state"))
    write_part_file(folder, feed, "first", [])
    write_part_file(folder, feed, "second", ROWS[feed][1::2])
    return query(spark, str(folder), state_dir=str(folder / "state"))


@pytest.fixture(scope="module")
def resumed_streams(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                in_two_calls,
                spark,
                tmp_path_factory.mktemp(name),
                catalog()[name],
                feed,
            )
            for name, feed in SOURCE_TABLES.items()
        }


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_resumed_stream_reads_only_new_files(resumed_streams, odd_dir, name):
    expected = sql(odd_dir, getattr(streams_sql, name.upper())).fetchall()
    assert_same_rows(collect_tuples(resumed_streams[name].result()), expected)


def test_resumed_merge_reuses_base_snapshot(spark, odd_dir, tmp_path):
    merged_df = in_two_calls(spark, tmp_path, upkeep.merge_amendments, "amendments")
    assert_matches_sql(merged_df, odd_dir, upkeep_sql.MERGE_AMENDMENTS)
    assert len(list((tmp_path / "state").rglob("base"))) == 1


def test_registry_persists_active_version_across_runs(spark, small_dir, tmp_path):
    first_row = (
        upkeep.retrain_and_promote(spark, small_dir, str(tmp_path))
        .filter("is_active")
        .first()
    )
    active_id = ModelRegistry(spark, f"{tmp_path}/registry").active_id()
    argv = [
        "query",
        "retrain_and_promote",
        small_dir,
        "--state",
        str(tmp_path),
        "--output",
        f"{tmp_path}/again",
    ]
    assert main(argv) == 0
    rerun_row = spark.read.parquet(f"{tmp_path}/again").filter("is_active").first()
    assert rerun_row == (
        "current",
        first_row.n_train,
        first_row.n_test,
        pytest.approx(first_row.rmsle),
        True,
    )
    assert ModelRegistry(spark, f"{tmp_path}/registry").active_id() == active_id
