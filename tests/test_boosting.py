"""Tests that boosting on rows aggregated by feature bin matches MLlib trained on one row per house."""

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from pricewright.models import BoostedTrees
from pricewright.operators.preparation import assemble_feature_vector
from tests.support import collect_tuples

FEATURES = ["size", "place"]


def sales(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id",
        "pmod(hash(id), 12) AS size",
        "pmod(hash(id, 1), 5) AS place",
        "size * (3 + place % 3) + hash(id, 2) % 999 / 70 AS price",
    )


@pytest.mark.parametrize("n_rows", [15, 200, 20_000])
def test_binned_training_matches_mllib_with_input_size_bounded_by_bin_count(
    spark, monkeypatch, n_rows
):
    sales_df = sales(spark, n_rows)
    is_validation = F.pmod(F.xxhash64(F.xxhash64("id"), F.lit(42)), F.lit(5)) == 0
    train_df = sales_df.withColumns(
        {"features": assemble_feature_vector(FEATURES), "validates": is_validation}
    ).coalesce(1)
    gbt = GBTRegressor(
        labelCol="price", maxDepth=3, stepSize=0.25, minInstancesPerNode=10, maxIter=20
    )
    n_trees = (
        gbt.copy()
        .setParams(validationIndicatorCol="validates", validationTol=0.02)
        .fit(train_df)
        .getNumTrees
    )
    expected = dict(
        collect_tuples(
            gbt.setMaxIter(n_trees)
            .fit(train_df)
            .transform(train_df)
            .select("id", "prediction")
        )
    )
    input_stats, original_fit = [], GBTRegressor.fit

    def spy_fit(estimator, binned_df):
        input_stats.append(binned_df.agg(F.count("*"), F.sum("weight")).first())
        return original_fit(estimator, binned_df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    model = BoostedTrees(max_trees=20, max_depth=3, min_gain=0.02).fit(
        sales_df, FEATURES, "price", "id"
    )
    assert model.tree_counts == [n_trees] and n_trees < 20
    assert dict(
        collect_tuples(model.predict(sales_df, "found").select("id", "found"))
    ) == pytest.approx(expected, rel=1e-9)
    assert [(row_count <= 3 * 60, weight) for row_count, weight in input_stats] == [
        (True, n_rows)
    ] * 2
