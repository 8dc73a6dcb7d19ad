"""Random forests and gradient-boosted trees, trained on every house with its individual price as the label.

MLlib splits only at bin boundaries, which it normally estimates from a sample. This module computes bins from exact
quantiles and orders the rows deterministically, so the same data produces the same trees regardless of storage layout.

MLlib keeps a bootstrap count and a node ID in memory for every row and tree, so forests on large tables are trained by
``forest_growth`` instead. It uses the same bins and split criterion, but draws different bootstrap samples.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import regression
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pricewright.errors import DataError
from pricewright.functions.columns import column
from pricewright.functions.numeric import as_number
from pricewright.models.base import Model
from pricewright.models.forest_growth import ForestTrainer
from pricewright.models.tree_nodes import LeafFinder, Tree, iter_leaves_by_tree
from pricewright.operators.preparation import assemble_feature_vector
from pricewright.operators.quantiles import compute_bin_splits_with_counts
from pricewright.operators.reshape import repartition_if_small
from pricewright.operators.split import SEED
from pricewright.session import cached, estimate_heap_per_task, run_in_parallel
from pricewright.storage.location import Location, checkpointed

VECTOR = "_bins"

# Every task shuffles statistics for all active nodes, so beyond a few tasks larger partitions are more efficient.
_FEW_TASKS = 32
_FEWEST_TASK_ROWS = 80_000
_MOST_TASK_ROWS = 1_000_000
# Lower bound for maxBins: MLlib finds the non-empty bins from a sample of maxBins ** 2 rows.
_FEWEST_MLLIB_BINS = 1024
_VALIDATE_ONE_IN = 5
_TREES_PER_PART = 25
# Train a forest with MLlib only if rows * trees is within this limit.
_MOST_MLLIB_DRAWS = 20_000_000


@dataclass(frozen=True)
class FeatureBins:
    """The bin boundaries for each feature."""

    cuts: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        number_bins: int,
        code_bins: int,
    ) -> tuple[FeatureBins, int]:
        """Return the fitted bins and the row count. Raises ``DataError`` if ``df`` is empty or has missing values.

        Integer features are treated as category codes, which need finer bins because adjacent values are unrelated.
        """
        code_cols = {
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        }
        # Null out the first feature wherever any column is missing, so its quantile scan also counts incomplete rows.
        has_missing = F.array_contains(
            F.array(*(as_number(name).isNull() for name in (*features, target))), True
        )
        masked_df = df.withColumn(
            features[0], F.when(~has_missing, column(features[0]))
        )
        splits_by_feature = compute_bin_splits_with_counts(
            masked_df,
            {
                name: code_bins if name in code_cols else number_bins
                for name in features
            },
            code_cols,
        )
        if len(splits_by_feature) < len(features):
            raise DataError("there are no complete rows to train on")
        _, n_rows, n_incomplete = splits_by_feature[features[0]]
        if n_incomplete:
            raise DataError(f"{n_incomplete} training rows have missing values")
        return (
            cls({name: splits.cuts for name, splits in splits_by_feature.items()}),
            n_rows,
        )

    @property
    def columns(self) -> list[str]:
        return [f"_bin_{index}" for index in range(len(self.cuts))]

    @property
    def sizes(self) -> list[int]:
        return [len(cuts) + 1 for cuts in self.cuts.values()]

    @property
    def most(self) -> int:
        return max(self.sizes)

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add one bin index column per feature, named as in ``columns``."""
        inputs = {
            f"{name}_input": as_number(feature)
            for name, feature in zip(self.columns, self.cuts)
        }
        splits = [[-math.inf, *cuts, math.inf] for cuts in self.cuts.values()]
        bucketizer = Bucketizer(
            inputCols=list(inputs), outputCols=self.columns, splitsArray=splits
        )
        return bucketizer.transform(df.withColumns(inputs)).drop(*inputs)

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``VECTOR`` column, which holds the bin indices as an MLlib feature vector."""
        return (
            self.with_numbers(df)
            .withColumn(VECTOR, assemble_feature_vector(self.columns))
            .drop(*self.columns)
        )


def to_bin_matrix(bin_arrays: Sequence[pa.Array]) -> np.ndarray:
    """Convert an Arrow batch of ``FeatureBins.columns`` to the ``(n_features, n_rows)`` matrix ``Tree`` expects."""
    if any(array.null_count for array in bin_arrays):
        raise DataError("trees cannot price rows with missing values")
    return np.array([array.to_numpy() for array in bin_arrays], np.int64)


@dataclass(frozen=True)
class TreeEnsemble(Model):
    """Base class for tree ensembles trained on binned features."""

    bins: FeatureBins

    @property
    def features(self) -> list[str]:
        return list(self.bins.cuts)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's reduction in squared error, averaged over all trees."""
        shares = self._summed_shares()
        return dict(zip(self.features, (shares / (shares.sum() or 1.0)).tolist()))

    @abstractmethod
    def _summed_shares(self) -> np.ndarray:
        """Return the sum of the per-tree feature importances."""


@dataclass(frozen=True)
class ArrayForest(TreeEnsemble):
    """A forest that averages the predictions of array-based trees."""

    trees: Sequence[Tree]

    @property
    def tree_counts(self) -> list[int]:
        return [len(self.trees)]

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        prices = [tree.price for tree in self.trees]
        broadcast_finders = df.sparkSession.sparkContext.broadcast(
            LeafFinder.sharing_grids(self.trees, prices)
        )

        @F.arrow_udf("double")
        def mean_price(*bin_arrays: pa.Array) -> pa.Array:
            finders = broadcast_finders.value
            return pa.array(
                sum(iter_leaves_by_tree(finders, to_bin_matrix(bin_arrays)))
                / len(finders)
            )

        binned = self.bins.with_numbers(repartition_if_small(df))
        return binned.withColumn(output, mean_price(*self.bins.columns)).drop(
            *self.bins.columns
        )

    def _summed_shares(self) -> np.ndarray:
        return sum(tree.gain_shares(len(self.features)) for tree in self.trees)

    def save(self, location: Location) -> None:
        (location / "trees.json").write_json({"cuts": self.bins.cuts})
        nodes = pa.Table.from_pylist(
            [{"tree": index, **tree._asdict()} for index, tree in enumerate(self.trees)]
        )
        (location / "nodes").write_table(location.spark.createDataFrame(nodes))

    @classmethod
    def load(cls, location: Location) -> ArrayForest:
        records = (
            (location / "nodes").read_table().toArrow().sort_by("tree").to_pylist()
        )
        trees = [
            Tree(*(np.array(record[name]) for name in Tree._fields))
            for record in records
        ]
        return cls(FeatureBins((location / "trees.json").read_json()["cuts"]), trees)


@dataclass(frozen=True)
class TreeModel(TreeEnsemble):
    """A model that averages one or more MLlib ensembles, weighted by tree count."""

    parts: Sequence[RandomForestRegressionModel | GBTRegressionModel]

    @property
    def tree_counts(self) -> list[int]:
        return [part.getNumTrees for part in self.parts]

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        df = self.bins.with_vector(repartition_if_small(df))
        for part in self.parts:
            df = part.transform(df)
        prediction_cols = [part.getPredictionCol() for part in self.parts]
        counts = self.tree_counts
        weighted_sum = F.expr(
            " + ".join(
                f"{count} * {name}" for count, name in zip(counts, prediction_cols)
            )
        )
        return df.withColumn(output, weighted_sum / sum(counts)).drop(
            VECTOR, *prediction_cols
        )

    def _summed_shares(self) -> np.ndarray:
        return np.array(self.tree_counts) @ np.array(
            [part.featureImportances.toArray() for part in self.parts]
        )

    def save(self, location: Location) -> None:
        class_names = [type(part).__name__ for part in self.parts]
        (location / "trees.json").write_json(
            {"parts": class_names, "cuts": self.bins.cuts}
        )
        save_tasks = [
            partial(part.save, get_part_location(location, index).path)
            for index, part in enumerate(self.parts)
        ]
        run_in_parallel(location.spark, save_tasks)

    @classmethod
    def load(cls, location: Location) -> TreeModel:
        metadata = (location / "trees.json").read_json()
        load_tasks = [
            partial(
                getattr(regression, class_name).load,
                get_part_location(location, index).path,
            )
            for index, class_name in enumerate(metadata["parts"])
        ]
        return cls(
            FeatureBins(metadata["cuts"]), run_in_parallel(location.spark, load_tasks)
        )


def get_part_location(model_location: Location, index: int) -> Location:
    """Return the location of one part of a saved ``TreeModel``, stored in MLlib's native format."""
    return model_location / f"part-{index}"


@dataclass(frozen=True)
class RandomForest:
    """Random forest estimator using bootstrap sampling, squared-error loss and all features at each split.

    Training cost scales with rows * trees and with nodes * bins.
    """

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 1
    number_bins: int = 128
    code_bins: int = 1024
    seed: int = SEED

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        key: str | None = None,
    ) -> TreeEnsemble:
        return self.fit_depths(df, features, target, [self.max_depth], key)[0]

    def fit_depths(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        depths: Sequence[int],
        key: str | None = None,
    ) -> list[TreeEnsemble]:
        """Fit one forest per depth limit, reading and binning the input only once."""
        bins, binned, n_rows = _bin_features(
            df, features, target, key, self.number_bins, self.code_bins
        )
        if n_rows * self.trees <= _MOST_MLLIB_DRAWS:
            with _training_set(bins, binned, n_rows) as houses:
                return run_in_parallel(
                    df.sparkSession,
                    [partial(self._grow, houses, bins, depth) for depth in depths],
                )
        trainer = ForestTrainer(bins.sizes, self.min_leaf_rows, self.seed)
        with checkpointed(trainer.blocks(binned, n_rows)) as blocks:
            full_trees = trainer.grow(blocks, self.trees, max(depths, default=0))
        return [
            ArrayForest(bins, [tree.down_to(depth) for tree in full_trees])
            for depth in depths
        ]

    def _grow(self, houses: DataFrame, bins: FeatureBins, depth: int) -> TreeModel:
        # MLlib is single-threaded between levels, so train sub-forests concurrently to keep the executors busy.
        part_sizes = [
            min(_TREES_PER_PART, self.trees - offset)
            for offset in range(0, self.trees, _TREES_PER_PART)
        ]
        seeds = (
            np.random.SeedSequence(self.seed).generate_state(len(part_sizes)).tolist()
        )
        estimators = [
            RandomForestRegressor(
                numTrees=n_trees,
                maxDepth=depth,
                minInstancesPerNode=self.min_leaf_rows,
                seed=seed,
                **_build_common_params(houses.sparkSession, bins, index),
            )
            for index, (n_trees, seed) in enumerate(zip(part_sizes, seeds))
        ]
        return TreeModel(
            bins,
            run_in_parallel(
                houses.sparkSession,
                [partial(estimator.fit, houses) for estimator in estimators],
            ),
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree estimator with squared-error loss and early stopping.

    An initial fit holds out a fifth of the training rows for validation and adds trees until the relative improvement
    in validation error falls below ``min_gain``. The model is then refitted on all training rows with that many trees.

    Boosting does not subsample, and no tree can separate rows with identical bins. Each such group (a *cell*) is
    therefore passed to MLlib as one row with its mean price, weighted by its row count. This preserves all split gains
    and leaf values.
    """

    max_trees: int = 200
    max_depth: int = 7
    step_size: float = 0.25
    min_gain: float = 0.005
    min_leaf_rows: int = 10
    number_bins: int = 128
    code_bins: int = 1024
    seed: int = SEED

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        key: str | None = None,
    ) -> TreeModel:
        bins, binned, n_rows = _bin_features(
            df, features, target, key, self.number_bins, self.code_bins
        )
        is_validation = (
            F.pmod(F.xxhash64("ticket", F.lit(self.seed)), F.lit(_VALIDATE_ONE_IN)) == 0
        )
        with cached(
            _aggregate_cells(
                binned.withColumn("validates", is_validation),
                [*bins.columns, "validates"],
                n_rows,
            )
        ) as cells:
            split_sizes = dict(cells.groupBy("validates").sum("weight").collect())
            n_trees = (
                self._helpful_trees(bins, cells, split_sizes[False])
                if len(split_sizes) == 2
                else 1
            )
            with _weighted_training_set(
                bins, _merge_cells(cells, bins.columns).drop("spread")
            ) as train_df:
                estimator = self._estimator(df.sparkSession, bins, n_rows).setMaxIter(
                    n_trees
                )
                return TreeModel(bins, [estimator.fit(train_df)])

    def _estimator(
        self, spark: SparkSession, bins: FeatureBins, n_rows: float
    ) -> GBTRegressor:
        can_split = n_rows >= 2 * self.min_leaf_rows
        return GBTRegressor(
            maxDepth=self.max_depth if can_split else 0,
            stepSize=self.step_size,
            weightCol="weight",
            minWeightFractionPerNode=(
                (self.min_leaf_rows - 0.5) / n_rows if can_split else 0
            ),
            seed=self.seed,
            **_build_common_params(spark, bins, 0),
        )

    def _helpful_trees(
        self, bins: FeatureBins, cells: DataFrame, n_training_rows: float
    ) -> int:
        # Two half-weight rows at mean +/- stddev reproduce a validation cell's squared error for any prediction.
        signs = F.explode(
            F.expr("IF(validates AND spread > 0, array(-1, 1), array(0))")
        )
        expanded_df = cells.withColumn("side", signs).selectExpr(
            *bins.columns,
            "validates",
            "label + side * spread AS label",
            "weight / (1 + abs(side)) AS weight",
        )
        estimator = self._estimator(
            cells.sparkSession, bins, n_training_rows
        ).setParams(
            maxIter=self.max_trees,
            validationIndicatorCol="validates",
            validationTol=self.min_gain,
        )
        with _weighted_training_set(bins, expanded_df) as train_val_df:
            return estimator.fit(train_val_df).getNumTrees


def _aggregate_cells(binned: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Return ``(*keys, weight, label, spread)``: the row count, label mean and label standard deviation per cell.

    The summation order depends only on the data, and large cells are partially aggregated across many tasks.
    """
    partitioned_df = binned.repartition(math.ceil(n_rows / _MOST_TASK_ROWS), "ticket")
    weighted_df = partitioned_df.withColumns(
        {"task": F.spark_partition_id(), "weight": F.lit(1.0), "spread": F.lit(0.0)}
    )
    partial_aggs = _merge_cells(
        weighted_df.sortWithinPartitions(*keys, "label"), [*keys, "task"]
    )
    return _merge_cells(
        partial_aggs.repartition(*keys).sortWithinPartitions(*keys, "task"), keys
    )


def _merge_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    mean = "sum(weight * label) / sum(weight)"
    mean_square = "sum(weight * (label * label + spread * spread)) / sum(weight)"
    agg_exprs = {
        "weight": "sum(weight)",
        "label": mean,
        "spread": f"sqrt(greatest({mean_square} - pow({mean}, 2), 0))",
    }
    return cells.groupBy(*keys).agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )


@contextmanager
def _weighted_training_set(bins: FeatureBins, cells: DataFrame) -> Iterator[DataFrame]:
    with _training_set(
        bins, cells.withColumn("ticket", F.xxhash64(*bins.columns)), cells.count()
    ) as train_df:
        yield train_df


def _build_common_params(
    spark: SparkSession, bins: FeatureBins, part: int
) -> dict[str, object]:
    return {
        "featuresCol": VECTOR,
        "labelCol": "label",
        "predictionCol": f"_part_{part}",
        "featureSubsetStrategy": "all",
        "maxBins": max(bins.most, _FEWEST_MLLIB_BINS),
        # Per-task memory budget for split statistics. A lower value needs more passes but produces the same trees.
        "maxMemoryInMB": min(max(estimate_heap_per_task(spark) // 2**20 // 10, 8), 256),
        "cacheNodeIds": True,
        "checkpointInterval": 16,
    }


def _bin_features(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    key: str | None,
    number_bins: int,
    code_bins: int,
) -> tuple[FeatureBins, DataFrame, int]:
    """Return the fitted bins, a DataFrame of ``(*bin indices, label, ticket)``, and the row count.

    ``ticket`` is a deterministic row hash used for partitioning and sampling.
    """
    bins, n_rows = FeatureBins.fit(df, features, target, number_bins, code_bins)
    row_hash = F.xxhash64(*([column(key)] if key else [*bins.columns, "_label"]))
    binned = bins.with_numbers(df).withColumn("_label", as_number(target))
    return (
        bins,
        binned.select(
            *bins.columns, F.col("_label").alias("label"), row_hash.alias("ticket")
        ),
        n_rows,
    )


@contextmanager
def _training_set(
    bins: FeatureBins, binned: DataFrame, n_rows: int
) -> Iterator[DataFrame]:
    """Yield the rows with their bin columns assembled into ``VECTOR``, partitioned and sorted deterministically."""
    n_partitions = max(
        math.ceil(n_rows / _MOST_TASK_ROWS),
        min(math.ceil(n_rows / _FEWEST_TASK_ROWS), _FEW_TASKS),
    )
    partitioned_df = (
        binned.repartition(n_partitions, "ticket")
        .sortWithinPartitions(*binned.columns)
        .select(
            assemble_feature_vector(bins.columns).alias(VECTOR),
            *binned.drop(*bins.columns).columns,
        )
    )
    # Checkpoint because MLlib samples its input, and Spark cannot recompute a post-shuffle sample after executor loss.
    with checkpointed(partitioned_df) as checkpointed_df, cached(checkpointed_df):
        yield checkpointed_df
