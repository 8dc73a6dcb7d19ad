"""Check that the random train/test split is exact in size, unbiased and deterministic."""

import math

import pytest
from pyspark.sql import functions as F

from pricewright import VersionedFolder
from pricewright.operators.split import SEED, mark_test_rows, mark_test_rows_by, ticket
from pricewright.plans.features import publish_train_test_split
from pricewright.queries.features import train_test_split
from pricewright.queries.warehouse import STANDARD_FEATURES, houses
from tests.support import assert_matches_sql, table, values


def held_out(df, **options):
    return set(values(mark_test_rows(df, "id", **options).filter("is_test"), "id"))


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (5, 1), (6, 2), (15, 3), (1001, 201)]
)
def test_holdout_size_is_20_percent_rounded_up(spark, n_rows, n_test):
    assert len(held_out(spark.range(n_rows))) == n_test


def test_split_matches_global_sort_regardless_of_scan_count(spark):
    df = spark.range(-20_000, 30_003)
    expected = set(values(df.orderBy(ticket("id", SEED)).limit(10_001), "id"))
    assert held_out(df) == expected
    assert (
        held_out(df.repartition(5).sortWithinPartitions(F.desc("id")), max_ranked=0)
        == expected
    )


def test_split_varies_by_seed_and_supports_string_keys(spark):
    df = table(spark, "id string", [f"H-{i}" for i in range(100)])
    first_ids = held_out(df, share=0.07)
    second_ids = held_out(df, share=0.07, seed=1)
    assert len(first_ids) == len(second_ids) == 7
    assert first_ids != second_ids


def test_split_is_uniform_across_id_ranges_and_modulo_buckets(spark):
    split_df = mark_test_rows(spark.range(40_000), "id")
    for group_expr in ("id DIV 2000", "id % 5", "id % 16"):
        for _, n_rows, n_test in (
            split_df.groupBy(F.expr(group_expr))
            .agg(F.count("*"), F.count_if("is_test"))
            .collect()
        ):
            assert abs(n_test / n_rows - 0.2) < 2 / math.sqrt(n_rows)


def test_split_query_returns_all_houses_with_a_price(spark, odd_dir):
    split_df = train_test_split(spark, odd_dir)
    assert_matches_sql(
        split_df.drop("is_test"),
        odd_dir,
        "SELECT id, saleprice FROM houses WHERE saleprice IS NOT NULL",
    )
    assert split_df.filter("is_test").count() == math.ceil(split_df.count() / 5)


def test_published_splits_are_disjoint_and_complete(spark, small_dir, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    publish_train_test_split(houses(spark, small_dir), STANDARD_FEATURES, output)
    train_ids, test_ids = (
        values(output.read(f"sets/is_test={flag}"), "id") for flag in ("false", "true")
    )
    assert sorted(train_ids + test_ids) == sorted(
        values(houses(spark, small_dir).filter("saleprice IS NOT NULL"), "id")
    )


@pytest.mark.parametrize("max_ranked", [0, 50_000])
def test_stratified_split_matches_splitting_each_group_separately(spark, max_ranked):
    df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id = 0 THEN NULL WHEN id < 12 THEN 1 ELSE 2 END AS zone"
    )
    stratified_rows = (
        mark_test_rows_by(df, "id", "zone", max_ranked=max_ranked)
        .filter("is_test")
        .collect()
    )
    per_group_dfs = [
        mark_test_rows(df.filter(df.zone.eqNullSafe(zone)), "id").filter("is_test")
        for zone in (None, 1, 2)
    ]
    assert set(stratified_rows) == {
        row for group_df in per_group_dfs for row in group_df.collect()
    }
