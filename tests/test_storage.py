"""Tests for versioned folders, keyed tables and scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewright import VersionedFolder
from pricewright.plans.amendments import SalesTable
from pricewright.session import run_in_parallel
from pricewright.storage.keyed_table import KeyedTable
from pricewright.storage.location import (
    materialize,
    new_scratch_location,
    scratch_scope,
    staged,
)
from tests.support import table, collect_tuples

CHANGES_SCHEMA = (
    "change_id long, changed_at timestamp_ntz, is_delete boolean, id long, price long"
)


def change(change_id, day, house_id, price=None):
    return change_id, datetime(2025, 1, day), price is None, house_id, price


def make_session_without_shared_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, getLocalProperty=lambda name: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_data_written_by_any_thread(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        (materialized_df,) = run_in_parallel(
            spark, [lambda: materialize(spark.range(3))]
        )
        assert materialized_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert Path(new_scratch_location(spark, "later").path).parent == checkpoint_dir


def test_staged_deletes_only_its_own_data_on_exit(spark):
    source_df = materialize(spark.range(3))
    paths_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    with staged(source_df) as staged_df:
        assert staged_df.count() == 3
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == paths_before
    assert source_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(make_session_without_shared_dir(master), "stage")


def test_local_master_falls_back_to_temp_dir():
    assert Path(
        new_scratch_location(make_session_without_shared_dir("local[4]"), "stage").path
    ).parent.is_dir()


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish() as version:
        (version / "note.json").write_json("first")
    with pytest.raises(KeyboardInterrupt), folder.publish() as version:
        (version / "note.json").write_json("half done")
        raise KeyboardInterrupt
    assert (folder.current() / "note.json").read_json() == "first"

    with folder.publish() as version:
        (version / "other.json").write_json("second")
    assert folder.current().names() == ["other.json"]


def test_retire_deletes_only_versions_from_current_run(spark, tmp_path):
    previous_run = VersionedFolder(spark, str(tmp_path))
    current_run = VersionedFolder(spark, str(tmp_path))
    for i, folder in enumerate([previous_run, current_run, current_run, current_run]):
        with folder.publish() as version:
            (version / "number.json").write_json(i)
    current_run.retire(keep=1)
    assert [
        (version / "number.json").read_json() for version in current_run.versions()
    ] == [0, 3]
    assert len(list(tmp_path.glob("*/number.json"))) == 2


def test_keyed_table_compaction_preserves_totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    totals = KeyedTable(
        VersionedFolder(spark, str(tmp_path)), ["key"], sum_by_key, max_changes=1
    )
    for n_merges in range(1, 6):
        totals.merge(table(spark, "key int, n long", [(0, 1), (0, 1), (n_merges, 7)]))
        assert dict(collect_tuples(totals.read())) == {0: 2 * n_merges} | dict.fromkeys(
            range(1, n_merges + 1), 7
        )
    assert len(totals.folder.versions()) == 3


def test_merge_ignores_stale_and_duplicate_changes(spark, tmp_path):
    sales = SalesTable(VersionedFolder(spark, str(tmp_path)))
    sales.create_if_absent(
        table(spark, "id long, price long", [(1, 10), (2, 20), (3, 30), (4, 40)])
    )
    newer_changes = [
        change(1, 9, 1, 11),
        change(2, 9, 2),
        change(3, 9, 5, 55),
        change(4, 9, 4, 44),
    ]
    older_changes = [
        change(5, 2, 1, 12),
        change(6, 2, 2, 22),
        change(7, 2, 4),
        change(8, 2, 6),
    ]
    for changes in (newer_changes, older_changes, newer_changes):
        sales.merge(table(spark, CHANGES_SCHEMA, changes))
        assert dict(collect_tuples(sales.read())) == {1: 11, 3: 30, 4: 44, 5: 55}


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    houses_df = table(spark, "id long, price long", [(1, 10), (2, 20)])
    changes_df = table(spark, CHANGES_SCHEMA, [change(1, 1, 1, 11), change(2, 1, 2)])
    sales = SalesTable(VersionedFolder(spark, str(tmp_path)))
    sales.create_if_absent(houses_df)
    with pytest.raises(Exception, match="power cut"):
        sales.merge(
            changes_df.repartition(2).withColumn(
                "price", F.coalesce("price", F.raise_error("power cut"))
            )
        )
    assert dict(collect_tuples(sales.read())) == {1: 10, 2: 20}

    reopened_sales = SalesTable(VersionedFolder(spark, str(tmp_path)))
    reopened_sales.create_if_absent(houses_df)
    reopened_sales.merge(changes_df)
    assert dict(collect_tuples(reopened_sales.read())) == {1: 11}


def test_appended_batches_are_compacted_into_few_directories(spark, tmp_path):
    for batch_ids in (range(5), range(5, 100)):
        folder = VersionedFolder(spark, str(tmp_path))
        for batch_id in batch_ids:
            with folder.append(batch_id, ["rows"]) as version:
                (Path(version.path) / "rows").mkdir(parents=True)
                pd.DataFrame({"batch": [batch_id]}).to_parquet(
                    Path(version.path) / "rows" / "part.parquet"
                )
    df = folder.read_appended("rows")
    assert sorted(row.batch for row in df.collect()) == list(range(100))
    # Expect one directory of 64 batches, four of 8 batches, and four uncompacted batches.
    assert len({Path(file).parent for file in df.inputFiles()}) == 9
    assert len(folder.versions()) < 25
