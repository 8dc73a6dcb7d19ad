"""Tests for size-aware lookup joins, key salting and row numbering."""

import pytest
from pyspark.sql import functions as F

from pricewright.operators.lookup import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    LookupTable,
    salted_join,
)
from pricewright.operators.ranking import (
    latest_per_key,
    top_k_per_group,
    with_sorted_position,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    settings,
    table,
    collect_tuples,
)


def test_lookup_is_broadcastable_up_to_the_row_limit(spark):
    with settings(spark, {BROADCAST_ROWS_SETTING: 10}):
        lookups = [LookupTable.of(spark.range(n_rows)) for n_rows in (0, 10, 11)]
    assert [(lookup.rows.count(), lookup.is_small) for lookup in lookups] == [
        (0, True),
        (10, True),
        (11, False),
    ]


def test_medium_lookup_is_fully_materialized_and_still_broadcastable(spark):
    lookup = LookupTable.of(spark.range(200_000))
    assert (lookup.rows.count(), lookup.rows.isLocal(), lookup.is_small) == (
        200_000,
        False,
        True,
    )


def test_large_strings_disable_broadcast_without_data_loss(spark):
    text_df = spark.range(3).select(
        "id", F.repeat(F.lit("x"), 50_000_000).alias("text")
    )
    lookup = LookupTable.of(text_df)
    assert not lookup.is_small
    assert lookup.rows.agg(F.sum(F.length("text"))).first()[0] == 150_000_000


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_handles_hot_null_and_unmatched_keys(spark, how):
    keys = ["hot"] * 300 + [None] * 200 + ["unknown"] * 100 + ["a", "b", "b"]
    labels = {"hot": 1, None: 2, "a": 3, "b": 4, "unused": 5}
    lookup = LookupTable.of(table(spark, "key string, label int", list(labels.items())))
    joined_df = lookup.join(
        table(spark, "key string", keys).repartition(6), ["key"], how
    )
    assert_same_rows(
        collect_tuples(joined_df),
        [(key, labels.get(key)) for key in keys if how == "left" or key in labels],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark):
    facts_df = spark.range(0, 6000, numPartitions=30).select(
        F.expr("IF(id % 3 = 0, 0, id) AS key")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(
            facts_df, spark.range(6000).toDF("key"), ["key"], "inner"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 1500


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_detects_hot_key_by_sampling_and_keeps_all_rows(spark):
    facts_df = spark.range(0, 300_000, numPartitions=30).select(
        F.expr("IF(id % 3 = 0, 0, id) AS key")
    )
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, HOT_KEY_ROWS_SETTING: 5_000}
    ):
        joined_df = salted_join(
            facts_df, spark.range(300_000).toDF("key"), ["key"], "inner"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 75_000


@pytest.mark.usefixtures("either_size")
def test_sorted_positions_are_contiguous_across_range_partitions(spark):
    rows = [("large", i) for i in range(500)] + [("small", 0), (None, 0), (None, 1)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_sorted_position(
            table(spark, "key string, x int", rows).repartition(3), ["key"], ["x"], "at"
        )
        assert_same_rows(collect_tuples(numbered_df), [(key, x, x) for key, x in rows])


def test_latest_per_key_returns_the_entire_latest_row(spark):
    rows = [(1, 5, 1, "old"), (1, 9, 2, "tied"), (1, 9, 3, None), (2, 1, 4, "only")]
    latest_df = latest_per_key(
        table(spark, "key int, at int, serial int, x string", rows),
        ["key"],
        ["at", "serial"],
    )
    assert_same_rows(collect_tuples(latest_df), rows[2:])


def test_top_k_applies_partial_limit_before_the_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], 2
    )
    assert "Partial" in get_executed_plan(top_k_df).partition("Exchange")[2]
    assert_same_rows(
        collect_tuples(top_k_df), [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)]
    )
