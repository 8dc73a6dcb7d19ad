"""Tests for the physical plan properties that let queries scale to much larger tables."""

import re

import pytest

from pricewright.operators.reshape import repartition_if_small
from pricewright.queries import catalog
from pricewright.queries.warehouse import houses
from tests.support import get_executed_plan


def get_query_plan(spark, data_dir, name):
    return get_executed_plan(catalog()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name", ["impute_median", "impute_mode", "standardize", "label_encode", "predict"]
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    assert not re.search(
        r"(?<!Broadcast)Exchange|Python|NestedLoop|Cartesian",
        get_query_plan(spark, small_dir, name),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    scan = (
        catalog()["predict"](spark, small_dir)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
    )
    scanned_columns = set(scan.requiredSchema().fieldNames())
    assert scanned_columns == {
        "id",
        "grlivarea",
        "totalbsmtsf",
        "neighborhood",
        "housestyle",
        "saledate",
        "saleprice",
    }
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert "IsNotNull(saleprice)" in pushed_filters
    assert "GreaterThanOrEqual(saledate,2024-01-01)" in pushed_filters


@pytest.mark.parametrize("name", ["head_preview", "top_categories", "largest_errors"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial",
        get_query_plan(spark, small_dir, name),
    )


def test_only_small_inputs_are_repartitioned(spark, medium_dir):
    sales_df = houses(spark, medium_dir)
    assert repartition_if_small(sales_df).rdd.getNumPartitions() >= min(
        2, spark.sparkContext.defaultParallelism
    )
    for large_or_unknown_size_df in (
        spark.range(10**12),
        spark.createDataFrame([(1,)], "id long"),
    ):
        joined_df = large_or_unknown_size_df.join(sales_df, "id", "left")
        assert repartition_if_small(joined_df) is joined_df
