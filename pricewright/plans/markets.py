"""Preprocess, split, train and compare models separately for each market with enough data.

Preprocessing, splitting and least squares are grouped by market, so a thousand markets share the same few scans. Only
MLlib models need a separate distributed job per market.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.errors import DataError
from pricewright.functions.columns import column, array_literal
from pricewright.functions.numeric import round_half_even
from pricewright.models import STANDARD_REGRESSORS, LeastSquares, Regressor
from pricewright.models.linear import LinearProblem, predict_by_group
from pricewright.operators.evaluation import score
from pricewright.operators.lookup import LookupTable
from pricewright.operators.moments import compute_moments_by_group
from pricewright.operators.preparation import Preparation, drop_missing_target
from pricewright.operators.reshape import create_local_dataframe
from pricewright.operators.split import mark_test_rows_by
from pricewright.session import run_in_parallel
from pricewright.spec import DatasetRules, FeatureSpec
from pricewright.storage.location import temporary
from pricewright.storage.versions import VersionedFolder

_NUMBER = "market_no"
_MARKETS_PER_BATCH = 1_000
_ROWS_PER_TASK = 500_000
_SCORES = "market string, model string, model_order int, n_test long, rmsle double"


def compare_models_by_market(
    df: DataFrame,
    spec: FeatureSpec,
    market_col: str,
    output: VersionedFolder,
    regressors: Mapping[str, Regressor] = STANDARD_REGRESSORS,
    rows_above: int = DatasetRules.rows_above,
    parallelism: int = 3,
) -> DataFrame:
    """Train and compare the models for each non-null value of the string column ``market_col``.

    Returns ``(<market_col>, model, n_train, n_test, rmsle, is_best)`` and publishes it as ``comparison``. Also
    publishes ``markets``, with each market's row count and whether it was ``skipped`` for having at most
    ``rows_above`` labeled rows.
    """
    spark = df.sparkSession
    sales_df = drop_missing_target(df, spec.target).filter(
        column(market_col).isNotNull()
    )
    sales_df = sales_df.select(
        column(market_col).alias("market"),
        *map(column, dict.fromkeys((spec.key, *spec.raw, spec.target))),
    )
    counts_df = (
        sales_df.groupBy("market")
        .agg(F.count("*").alias("n"))
        .withColumn("skipped", F.col("n") <= rows_above)
    )

    with output.publish() as version, temporary(spark, "scores") as scores_dir:
        report_df = (
            (version / "markets")
            .write_table(counts_df.withColumnRenamed("market", market_col))
            .toDF(*counts_df.columns)
        )
        markets_by_size = (
            report_df.filter("NOT skipped")
            .orderBy(F.desc("n"))
            .select("market", "n")
            .toLocalIterator()
        )
        scores_dir.write_table(create_local_dataframe(spark, [], _SCORES))
        while batch := dict(islice(markets_by_size, _MARKETS_PER_BATCH)):
            batch_scores_df = create_local_dataframe(
                spark,
                _score_markets(sales_df, batch, spec, regressors, parallelism),
                _SCORES,
            )
            batch_scores_df.coalesce(1).write.parquet(scores_dir.path, mode="append")

        scores_df = scores_dir.read_table(_SCORES).withColumn(
            "rmsle", round_half_even("rmsle")
        )
        comparison_df = scores_df.join(report_df, "market").select(
            F.col("market").alias(market_col),
            "model",
            (F.col("n") - F.col("n_test")).alias("n_train"),
            "n_test",
            "rmsle",
            (
                F.row_number().over(
                    Window.partitionBy("market").orderBy("rmsle", "model_order")
                )
                == 1
            ).alias("is_best"),
        )
        return (version / "comparison").write_table(comparison_df)


def _score_markets(
    sales_df: DataFrame,
    row_counts: Mapping[str, int],
    spec: FeatureSpec,
    regressors: Mapping[str, Regressor],
    parallelism: int,
) -> Iterator[tuple[object, ...]]:
    """Yield rows in the ``_SCORES`` schema for a batch of markets, given as a mapping of market to row count."""
    spark = sales_df.sparkSession
    markets = list(row_counts)
    market_ids = LookupTable.of(
        create_local_dataframe(
            spark, enumerate(markets), f"{_NUMBER} int, market string"
        )
    )
    batch_df = market_ids.join(sales_df, ["market"], "inner")
    preparation, split_df = run_in_parallel(
        spark,
        [
            partial(Preparation.fit, batch_df, spec, _NUMBER),
            partial(mark_test_rows_by, batch_df, spec.key, _NUMBER),
        ],
    )
    prepared = preparation.transform(split_df).select(
        _NUMBER, "is_test", *map(column, (spec.key, *spec.prepared, spec.target))
    )
    with temporary(spark, "markets") as temp_dir:
        partitioned_df = temp_dir.write_table(
            _range_partition_by_market(prepared, spec.key, list(row_counts.values())),
            partition_by=[_NUMBER],
        )
        for order, (model_name, regressor) in enumerate(regressors.items(), start=1):
            if isinstance(regressor, LeastSquares):
                scores = _score_least_squares(partitioned_df, spec, len(markets))
            else:
                market_dfs = [
                    partitioned_df.filter(F.col(_NUMBER) == market_id)
                    for market_id in range(len(markets))
                ]
                scores = run_in_parallel(
                    spark,
                    [
                        partial(_fit_and_score_regressor, df, spec, regressor)
                        for df in market_dfs
                    ],
                    parallelism,
                )
            yield from (
                (market, model_name, order, *metrics)
                for market, metrics in zip(markets, scores, strict=True)
            )


def _range_partition_by_market(
    df: DataFrame, key: str, row_counts: Sequence[int]
) -> DataFrame:
    """Range-partition by market into evenly sized partitions, so large markets span many and each holds few markets.

    The row counts are already known, which avoids the sampling scan ``repartitionByRange`` needs to find its bounds.
    """
    *offsets, total_rows = accumulate(row_counts, initial=0)
    n_partitions = math.ceil(total_rows / _ROWS_PER_TASK)
    offset, row_count = (
        array_literal(values, "long")[F.col(_NUMBER)]
        for values in (offsets, row_counts)
    )
    position = offset + F.pmod(F.xxhash64(column(key)), row_count)
    return df.repartitionById(
        n_partitions, (position / total_rows * n_partitions).cast("int")
    )


def _score_least_squares(
    prepared: DataFrame, spec: FeatureSpec, n_markets: int
) -> list[tuple[int, float]]:
    moments_by_id = compute_moments_by_group(
        prepared.filter("NOT is_test"), [*spec.prepared, spec.target], _NUMBER
    )
    if len(moments_by_id) < n_markets or any(
        moments.with_gaps for moments in moments_by_id.values()
    ):
        raise DataError("a market has no rows to train on, or a feature without values")
    models = {
        market_id: LinearProblem.of(moments, spec.prepared, spec.target).least_squares()
        for market_id, moments in moments_by_id.items()
    }
    scoring_cols = {
        "actual": column(spec.target),
        "prediction": predict_by_group(_NUMBER, models),
    }
    scores_df = score(
        prepared.filter("is_test").withColumns(scoring_cols), [_NUMBER]
    ).select(_NUMBER, "n", "rmsle")
    return [row[1:] for row in sorted(scores_df.collect())]


def _fit_and_score_regressor(
    prepared: DataFrame, spec: FeatureSpec, regressor: Regressor
) -> tuple[int, float]:
    model = regressor.fit(
        prepared.filter("NOT is_test"), spec.prepared, spec.target, spec.key
    )
    predictions_df = model.predict(prepared.filter("is_test"), "prediction").withColumn(
        "actual", column(spec.target)
    )
    return tuple(score(predictions_df).select("n", "rmsle").first())
