"""Exact k-nearest-neighbour search for comparable sales on two numeric features, within each listing's segment.

Each segment's sales are range-partitioned on the first feature into *strips* of bounded size. A listing first searches
its own (home) strip to establish a search radius, then only the other strips within that radius. Within a strip, the
search window expands along the second feature until no closer sale can exist. This avoids a cross join between a
segment's listings and sales, and no segment has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import column
from pricewright.operators.lookup import LookupTable
from pricewright.operators.preparation import drop_missing_target
from pricewright.operators.ranking import top_k_per_group, with_sorted_position
from pricewright.operators.scaling import Scaler
from pricewright.spec import FeatureSpec
from pricewright.storage.location import materialize

_STRIP_KEY = ["segment", "strip"]
_LISTINGS_PER_TASK = 200_000
_DISTANCE_BATCH_SIZE = 1 << 20


def comparable_sales(
    houses: DataFrame,
    listings: DataFrame,
    spec: FeatureSpec,
    k: int = 5,
    strip_sales: int = 100_000,
) -> DataFrame:
    """Return each listing's ``k`` nearest sales as ``(listing_id, place, house_id, distance, <target>, comparable_price)``.

    ``spec`` must have two continuous features, which are imputed and scaled using statistics from all houses, and one
    categorical feature, which must match and be non-null. Ties are broken by descending key. ``comparable_price`` is
    the median price of the selected sales.
    """
    (x_col, y_col), (segment_col,) = spec.continuous, spec.categorical
    scaler = Scaler.fit(houses, spec.continuous)
    scales = [scaler.scales[name][None].scale for name in spec.continuous]

    def to_points(df: DataFrame, **extra_cols: str) -> DataFrame:
        col_mapping = {"segment": segment_col, "x": x_col, "y": y_col, **extra_cols}
        imputed_df = scaler.fill(df.filter(column(segment_col).isNotNull()))
        return imputed_df.select(
            *(column(source).alias(alias) for alias, source in col_mapping.items())
        )

    sales = to_points(
        drop_missing_target(houses, spec.target), house_id=spec.key, price=spec.target
    )
    # Among sales with identical coordinates, only the top k by the tie-breaker can ever be selected.
    sales = top_k_per_group(sales, ["segment", "x", "y"], [F.desc("house_id")], k).drop(
        "place"
    )
    sales = with_sorted_position(sales, ["segment"], ["x", "y", "house_id"], "position")
    sales = sales.withColumn("strip", F.expr(f"position DIV {int(strip_sales)}")).drop(
        "position"
    )
    strip_bounds = sales.groupBy(*_STRIP_KEY).agg(
        F.min("x").alias("low"), F.max("x").alias("high")
    )
    next_low = F.lead("low").over(Window.partitionBy("segment").orderBy("strip"))
    strips = LookupTable.of(strip_bounds.withColumn("next_low", next_low))

    is_home_strip = "(strip = 0 OR x >= low) AND (next_low IS NULL OR x < next_low)"
    queries = materialize(to_points(listings, listing_id="listing_id"))
    home_matches = materialize(
        _find_nearest_sales(
            strips.join(queries, ["segment"], "inner").filter(is_home_strip),
            sales,
            scales,
            k,
        )
    )
    radii = home_matches.groupBy("listing_id").agg(
        F.when(F.count("*") >= k, F.max("distance")).alias("radius")
    )
    strip_distance = (
        F.greatest(F.col("low") - F.col("x"), F.col("x") - F.col("high")) / scales[0]
    )
    other_strips = strips.join(
        queries.join(radii, "listing_id"), ["segment"], "inner"
    ).filter(f"NOT ({is_home_strip})")
    other_matches = _find_nearest_sales(
        other_strips.filter(
            F.col("radius").isNull() | (strip_distance <= F.col("radius"))
        ),
        sales,
        scales,
        k,
    )

    nearest = top_k_per_group(
        home_matches.union(other_matches),
        ["listing_id"],
        ["distance", F.desc("house_id")],
        k,
    )
    median_price = (
        F.median("price")
        .over(Window.partitionBy("listing_id"))
        .alias("comparable_price")
    )
    return nearest.select(
        "listing_id",
        "place",
        "house_id",
        "distance",
        F.col("price").alias(spec.target),
        median_price,
    )


def _find_nearest_sales(
    queries: DataFrame, sales: DataFrame, scales: Sequence[float], k: int
) -> DataFrame:
    """Return the nearest sales for each (listing, strip) pair. Hot strips are salted across several tasks."""
    block_counts = LookupTable.of(
        queries.groupBy(*_STRIP_KEY).agg(
            F.ceil(F.count("*") / _LISTINGS_PER_TASK).alias("n_blocks")
        )
    )
    salted_queries = block_counts.join(queries, _STRIP_KEY).select(
        *_STRIP_KEY,
        F.pmod(F.xxhash64("listing_id"), "n_blocks").alias("block"),
        "listing_id",
        "x",
        "y",
    )
    replicated_sales = block_counts.join(sales, _STRIP_KEY, "inner").withColumn(
        "block", F.expr("explode(sequence(0, n_blocks - 1))")
    )
    schema = salted_queries.select("listing_id", F.col("x").alias("distance")).schema
    for field in sales.select("house_id", "price").schema:
        schema = schema.add(field)
    cogrouped = salted_queries.groupBy(*_STRIP_KEY, "block").cogroup(
        replicated_sales.groupBy(*_STRIP_KEY, "block")
    )
    return cogrouped.applyInArrow(_make_strip_searcher(*scales, k), schema)


def _make_strip_searcher(
    x_scale: float, y_scale: float, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that finds each listing's ``k`` nearest sales in one strip, including ties for k-th place."""

    def search(listings: pa.Table, strip: pa.Table) -> pa.Table:
        strip = strip.sort_by("y")
        sale_x, sale_y, x, y = (
            table[name].to_numpy() for table in (strip, listings) for name in "xy"
        )
        padded_y = np.concatenate([[-np.inf], sale_y, [np.inf]])
        pending = np.arange(len(x))
        width = 4 * k
        matches = []
        while len(pending):
            width = min(4 * width, len(sale_y))
            unresolved = []
            for batch in np.array_split(
                pending, -(-len(pending) * width // _DISTANCE_BATCH_SIZE)
            ):
                start = np.clip(
                    np.searchsorted(sale_y, y[batch]) - width // 2,
                    0,
                    len(sale_y) - width,
                )
                window = start[:, None] + np.arange(width)
                dx = (x[batch, None] - sale_x[window]) / x_scale
                dy = (y[batch, None] - sale_y[window]) / y_scale
                distance = np.sqrt(dx * dx + dy * dy)
                kth = min(k, width) - 1
                radius = np.partition(distance, kth, axis=1)[:, kth]
                min_outside_distance = (
                    np.minimum(
                        y[batch] - padded_y[start],
                        padded_y[start + width + 1] - y[batch],
                    )
                    / y_scale
                )
                is_resolved = (min_outside_distance > radius) | (width == len(sale_y))
                row, col = np.nonzero(
                    (distance <= radius[:, None]) & is_resolved[:, None]
                )
                matches.append((batch[row], distance[row, col], window[row, col]))
                unresolved.append(batch[~is_resolved])
            pending = np.concatenate(unresolved)
        listing_indices, distance, sale_indices = map(np.concatenate, zip(*matches))
        sale_columns = {
            name: strip[name].take(sale_indices) for name in ("house_id", "price")
        }
        return pa.table(
            {
                "listing_id": listings["listing_id"].take(listing_indices),
                "distance": distance,
                **sale_columns,
            }
        )

    return search
