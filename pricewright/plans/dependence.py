"""Compute the partial dependence of a tree model's predicted price on each continuous feature."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.models import PriceModels, explain
from pricewright.operators.preparation import drop_missing_target
from pricewright.operators.quantiles import summarize
from pricewright.operators.reshape import create_local_dataframe
from pricewright.spec import scaled_name

_DECILES = {f"decile_{number}": number / 10 for number in range(1, 10)}


def partial_dependence_by_decile(
    df: DataFrame, price_models: PriceModels, model_name: str
) -> DataFrame:
    """Compute the mean prediction over the labeled rows with each continuous feature fixed at each of its deciles.

    Returns ``(feature, decile, area, n, mean_prediction)``, where ``area`` is the feature's exact decile over all rows.
    The other features keep their observed values.
    """
    spec = price_models.preparation.spec
    scaler = price_models.preparation.scaler
    deciles = (
        summarize(df, spec.continuous, quantiles=_DECILES)
        .select("feature", *_DECILES)
        .collect()
    )
    grids, labels = {}, {}
    for name, *areas in deciles:
        stats = scaler.scales[name][None]
        grids[scaled_name(name)] = [(area - stats.mean) / stats.scale for area in areas]
        labels |= {
            (scaled_name(name), index): (name, index + 1, area)
            for index, area in enumerate(areas)
        }
    prepared_df = price_models.preparation.transform(
        drop_missing_target(df, spec.target)
    )
    mean_predictions = sorted(
        explain.partial_dependence(
            price_models.models[model_name], prepared_df, grids
        ).collect()
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (*labels[feature, index], n, mean)
            for feature, index, n, mean in mean_predictions
        ],
        "feature string, decile int, area double, n long, mean_prediction double",
    )
