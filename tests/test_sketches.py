"""Check that sketch-based estimates are within their error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewright.operators import sketches
from pricewright.queries import profiling
from pricewright.queries.warehouse import NUMERIC_COLUMNS, TEXT_FEATURES
from tests.support import assert_same_rows, sql, collect_tuples


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def present(data_dir, column):
    return pd.Series(
        [value for (value,) in sql(data_dir, f"SELECT {column} FROM houses").fetchall()]
    ).dropna()


def assert_near_rank(sample, estimate, probability, rank_error):
    assert (sample < estimate).sum() <= (probability + rank_error) * len(sample) + 1
    assert (sample <= estimate).sum() >= (probability - rank_error) * len(sample) - 1


def test_quartiles(spark, data_dir):
    by_column = {
        row.column_name: row
        for row in profiling.approx_quartiles(spark, data_dir).collect()
    }
    for column in NUMERIC_COLUMNS:
        sample, row = present(data_dir, column), by_column[column]
        assert (row.n, row.min_value, row.max_value) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row["median"], 0.5),
            (row.q3, 0.75),
        ):
            assert_near_rank(sample, estimate, probability, 0.001)


def test_quartiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(0, 2_000_000, numPartitions=12).withColumn(
        "nothing", F.lit(None).cast("int")
    )
    id_stats, null_stats = sorted(
        sketches.approx_quartiles(df, ["id", "nothing"]).collect()
    )
    assert [id_stats.q1, id_stats["median"], id_stats.q3] == pytest.approx(
        [500_000, 1_000_000, 1_500_000], abs=2000
    )
    assert tuple(null_stats) == ("nothing", 0, *[None] * 5)


def test_distinct_counts(spark, data_dir):
    actual = profiling.approx_distinct_categories(spark, data_dir).collect()
    assert [row.column_name for row in actual] == [*TEXT_FEATURES, "remarks"]
    for row in actual:
        sample = present(data_dir, row.column_name)
        assert row.n_values == len(sample)
        assert abs(row.n_classes - sample.nunique()) <= 0.05 * sample.nunique()


def test_frequent_categories(spark, data_dir):
    expected = [
        (column, category, count, len(sample))
        for column, sample in (
            (column, present(data_dir, column)) for column in TEXT_FEATURES
        )
        for category, count in sample.value_counts().items()
        if count * 200 >= len(sample)
    ]
    assert_same_rows(
        collect_tuples(profiling.approx_frequent_categories(spark, data_dir)), expected
    )


def test_category_at_frequency_threshold_is_found_in_high_cardinality_column(spark):
    category_expr = (
        "CASE WHEN id < 300 THEN 'early' WHEN id >= 60000 THEN NULL ELSE string(id) END"
    )
    df = spark.range(0, 500_000, numPartitions=40).select(
        F.expr(category_expr).alias("c")
    )
    assert collect_tuples(sketches.frequent_categories(df, ["c"])) == [
        ("c", "early", 300, 60_000)
    ]


def test_sketches_from_many_partitions_are_merged_in_two_stages(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", 3)
    category_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END AS c"
    df = spark.range(0, 520_000, numPartitions=12).selectExpr("id", category_expr)
    assert collect_tuples(sketches.frequent_categories(df, ["c"])) == [
        ("c", "", pytest.approx(2600, abs=120), 520_000)
    ]
    assert sketches.approx_distinct_counts(
        df, ["c"]
    ).first().n_classes == pytest.approx(515_402, rel=0.03)
    assert sketches.approx_quartiles(df, ["id"]).first()["median"] == pytest.approx(
        260_000, abs=520
    )


def test_price_rollup(spark, data_dir):
    groups = sql(
        data_dir,
        """SELECT ['neighborhood_year', 'neighborhood', 'year', 'all'][grouping(neighborhood, sale_year) + 1],
                  neighborhood, sale_year, list(saleprice)
           FROM (SELECT *, year(saledate) AS sale_year FROM houses WHERE saleprice IS NOT NULL)
           GROUP BY CUBE (neighborhood, sale_year)""",
    ).fetchall()
    prices_by_group = {tuple(key): np.array(sample) for *key, sample in groups}
    actual = profiling.approx_price_rollup(spark, data_dir).collect()
    assert len(actual) == len(prices_by_group)
    for row in actual:
        sample = prices_by_group[row[:3]]
        assert (row.n, row.min_price, row.max_price) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        assert_near_rank(sample, row.median_price, 0.5, 0.02)
