"""Model explainability: feature importances, partial dependence, and per-prediction feature contributions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import column, array_literal
from pricewright.functions.numeric import clamp_nonnegative, round_half_even
from pricewright.models.base import Model
from pricewright.models.tree_nodes import LeafFinder, iter_leaves_by_tree
from pricewright.models.trees import (
    ArrayForest,
    TreeEnsemble,
    TreeModel,
    to_bin_matrix,
    get_part_location,
)
from pricewright.operators.evaluation import score
from pricewright.operators.lookup import LookupTable
from pricewright.operators.reshape import create_local_dataframe, repartition_if_small
from pricewright.operators.split import SEED, ticket
from pricewright.spec import FeatureSpec
from pricewright.storage.location import Location, temporary

# Number of features and decimal places shown in an importance chart.
CHARTED_FEATURES = 10
IMPORTANCE_DECIMALS = 4

_ROWS_PER_SHUFFLE_GROUP = 10_000
# Schema of the tree node fields in a saved MLlib ensemble. Node ids are assigned in pre-order.
_SAVED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int, split: struct<featureIndex: int>>
"""


def top_importances(
    spark: SparkSession, importances: Mapping[str, float], k: int = CHARTED_FEATURES
) -> DataFrame:
    """Return ``(place, feature, importance)`` for the top ``k`` features, ties broken by name, rounded for display."""
    top_features = sorted(importances, key=lambda name: (-importances[name], name))[:k]
    rows = [
        (rank, name, importances[name])
        for rank, name in enumerate(top_features, start=1)
    ]
    importance_df = create_local_dataframe(
        spark, rows, "place int, feature string, importance double"
    )
    return importance_df.withColumn(
        "importance", round_half_even("importance", IMPORTANCE_DECIMALS)
    )


def with_shuffled_features(
    df: DataFrame, spec: FeatureSpec, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Add ``shuffled``, a struct of another row's preprocessed features, sampled without replacement.

    Rows are randomly assigned to buckets of bounded size, and each takes the features of the next row in its bucket,
    wrapping around at the end. Every pairing is equally likely, and each task processes only its share of the buckets.
    """
    n_buckets = max(1, math.ceil(n_rows / _ROWS_PER_SHUFFLE_GROUP))
    # Test rows were selected by hashing their keys with ``seed``, so bucketing and ordering each need a different seed.
    bucket_window = Window.partitionBy(
        F.pmod(ticket(spec.key, seed + 1), F.lit(n_buckets))
    )
    window = bucket_window.orderBy(ticket(spec.key, seed + 2), column(spec.key))
    features = F.struct(*map(column, spec.prepared))
    return df.withColumn(
        "shuffled",
        F.coalesce(F.lead(features).over(window), F.first(features).over(window)),
    )


def permutation_importance(
    model: Model, prepared: DataFrame, spec: FeatureSpec, seed: int = SEED
) -> DataFrame:
    """Return ``(feature, n_test, base_rmsle, shuffled_rmsle, increase)``, permuting one feature at a time."""
    features = spec.prepared
    n_rows = prepared.count()
    shuffled_df = with_shuffled_features(prepared, spec, n_rows, seed)
    # The null variant leaves every feature unchanged and provides the baseline score.
    variants_df = shuffled_df.withColumn(
        "variant", F.explode(F.lit([None, *features]))
    ).withColumns(
        {
            name: F.when(F.col("variant") == name, F.col("shuffled")[name]).otherwise(
                column(name)
            )
            for name in features
        }
    )
    predictions_df = model.predict(variants_df, "prediction").withColumn(
        "actual", column(spec.target)
    )
    rmsle_by_variant = dict(
        score(predictions_df, ["variant"]).select("variant", "rmsle").collect()
    )
    scores_df = create_local_dataframe(
        prepared.sparkSession,
        [
            (name, n_rows, rmsle_by_variant.get(None), rmsle_by_variant.get(name))
            for name in features
        ],
        "feature string, n_test long, base_rmsle double, shuffled_rmsle double",
    )
    return scores_df.withColumn(
        "increase", F.col("shuffled_rmsle") - F.col("base_rmsle")
    )


def compute_contributions(
    forest: TreeEnsemble, prepared: DataFrame, keys: list[str]
) -> DataFrame:
    """Return ``(*keys, prediction, base_price, <feature>_contribution, ...)``, an additive breakdown of each price.

    A tree's prediction starts at its root mean, and the change at each split on a row's decision path is attributed to
    the split feature. Contributions are precomputed per leaf, then averaged over the leaves that each row reaches.
    """
    explain_fn = (
        _compute_contributions_in_tasks
        if isinstance(forest, ArrayForest)
        else _compute_contributions_by_join
    )
    return explain_fn(forest, repartition_if_small(prepared), keys)


def _compute_contributions_in_tasks(
    forest: ArrayForest, prepared: DataFrame, keys: list[str]
) -> DataFrame:
    """Average leaf contributions inside a UDF, to avoid exploding each input row into one row per tree."""
    output_cols = [
        "prediction",
        "base_price",
        *(f"{name}_contribution" for name in forest.features),
    ]
    node_values = []
    for tree in forest.trees:
        value_arrays = [
            tree.price,
            np.full_like(tree.price, tree.price[0]),
            tree.moves(len(forest.features)),
        ]
        node_values.append(np.column_stack(value_arrays))
    broadcast = prepared.sparkSession.sparkContext.broadcast(
        (LeafFinder.sharing_grids(forest.trees), node_values)
    )

    @F.arrow_udf("array<double>")
    def average_leaf_values(*bin_indices: pa.Array) -> pa.Array:
        finders, values_by_tree = broadcast.value
        values_and_leaves = zip(
            values_by_tree, iter_leaves_by_tree(finders, to_bin_matrix(bin_indices))
        )
        means = sum(
            values.take(leaves, axis=0) for values, leaves in values_and_leaves
        ) / len(finders)
        return pa.ListArray.from_arrays(
            np.arange(0, means.size + 1, len(output_cols), np.int32), means.ravel()
        )

    df = forest.bins.with_numbers(prepared).select(
        *keys, average_leaf_values(*forest.bins.columns).alias("_figures")
    )
    return df.groupBy(*keys).agg(
        *(F.avg(F.col("_figures")[i]).alias(name) for i, name in enumerate(output_cols))
    )


def _compute_contributions_by_join(
    forest: TreeModel, prepared: DataFrame, keys: list[str]
) -> DataFrame:
    """Get each row's leaf indices from MLlib and join them to the per-leaf contributions."""
    df = forest.bins.with_vector(prepared)
    for part_index, part in enumerate(forest.parts):
        df = part.transform(df, {part.leafCol: f"_leaves_{part_index}"})
    leaf_ids = F.concat(
        *(
            vector_to_array(f"_leaves_{part_index}")
            for part_index in range(len(forest.parts))
        )
    )
    row_leaves_df = df.select(
        *keys, F.posexplode(leaf_ids.cast("array<int>")).alias("tree", "leaf")
    )
    contributions = [
        F.avg(F.col("moves")[i]).alias(f"{name}_contribution")
        for i, name in enumerate(forest.features)
    ]
    with temporary(prepared.sparkSession, "forest") as model_dir:
        forest.save(model_dir)
        leaf_lookup = LookupTable.of(_load_leaf_contributions(model_dir, forest))
    return (
        leaf_lookup.join(row_leaves_df, ["tree", "leaf"])
        .groupBy(*keys)
        .agg(
            F.avg("leaf_price").alias("prediction"),
            F.avg("root_price").alias("base_price"),
            *contributions,
        )
    )


def partial_dependence(
    forest: TreeEnsemble, prepared: DataFrame, grids: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return ``(feature, step, n, mean_prediction)``: the mean prediction with a feature fixed at each grid value.

    ``step`` is the zero-based index into the feature's grid. Predictions depend only on bins, so rows with the same
    bins for all other features are grouped, scored once, and weighted by their count.
    """
    binned_df = forest.bins.with_numbers(prepared)

    def expand_grid(feature: str) -> DataFrame:
        other_bins = {
            name: bin_col
            for name, bin_col in zip(forest.features, forest.bins.columns)
            if name != feature
        }
        grouped_df = binned_df.groupBy(*other_bins.values()).agg(
            F.count("*").alias("_rows"),
            *(F.min(column(name)).alias(name) for name in other_bins),
        )
        grid_points = F.posexplode(array_literal(grids[feature], "double")).alias(
            "_step", feature
        )
        return grouped_df.select(
            F.lit(feature).alias("_feature"),
            "_rows",
            *map(column, other_bins),
            grid_points,
        )

    predictions_df = forest.predict(
        reduce(DataFrame.unionByName, map(expand_grid, grids)), "_price"
    )
    return predictions_df.groupBy(
        F.col("_feature").alias("feature"), F.col("_step").alias("step")
    ).agg(
        F.sum("_rows").alias("n"),
        (F.sum(F.col("_rows") * clamp_nonnegative("_price")) / F.sum("_rows")).alias(
            "mean_prediction"
        ),
    )


def _load_leaf_contributions(model_dir: Location, forest: TreeModel) -> DataFrame:
    """Return ``(tree, leaf, root_price, leaf_price, moves)``, where ``moves`` holds the per-feature contributions.

    Reads the saved model, since MLlib does not otherwise expose tree nodes to Python.
    """
    n_features = len(forest.features)

    def compute_leaf_contributions(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("id")
        prices = nodes["prediction"].to_numpy()
        contributions = np.zeros((len(nodes), n_features))
        for node in nodes[nodes["leftChild"] >= 0].itertuples():
            for child in (node.leftChild, node.rightChild):
                contributions[child] = contributions[node.id]
                contributions[child, node.featureIndex] += (
                    prices[child] - prices[node.id]
                )
        leaves = np.flatnonzero(nodes["leftChild"] < 0)
        return pd.DataFrame(
            {
                "tree": nodes["tree"].iloc[0],
                "leaf": range(len(leaves)),
                "root_price": prices[0],
                "leaf_price": prices[leaves],
                "moves": list(contributions[leaves]),
            }
        )

    tree_counts = forest.tree_counts
    node_dfs = [
        (get_part_location(model_dir, part_index) / "data")
        .read_table(_SAVED_NODES_SCHEMA)
        .selectExpr(
            f"treeID + {sum(tree_counts[:part_index])} AS tree",
            "nodeData.*",
            "nodeData.split.featureIndex",
        )
        for part_index in range(len(tree_counts))
    ]
    schema = (
        "tree int, leaf int, root_price double, leaf_price double, moves array<double>"
    )
    return (
        reduce(DataFrame.union, node_dfs)
        .drop("split")
        .groupBy("tree")
        .applyInPandas(compute_leaf_contributions, schema)
    )
