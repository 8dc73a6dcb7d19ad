"""Tests for the comparable sales search when neighborhoods span many range buckets (strips)."""

import pytest

from pricewright import FeatureSpec
from pricewright.operators.comparables import comparable_sales
from pricewright.queries.valuers_sql import COMPARABLE_SALES
from pricewright.queries.warehouse import houses, read_current_listings
from tests.support import assert_matches_sql, table, collect_tuples

SPEC = FeatureSpec(("grlivarea", "totalbsmtsf"), ("neighborhood",))


def test_small_buckets_match_brute_force_search(spark, small_dir):
    result_df = comparable_sales(
        houses(spark, small_dir),
        read_current_listings(spark, small_dir),
        SPEC,
        strip_sales=7,
    )
    assert_matches_sql(result_df, small_dir, COMPARABLE_SALES)


@pytest.mark.parametrize("strip_sales", [2, 1000])
def test_ties_between_equidistant_or_identical_houses_are_broken_by_highest_id(
    spark, strip_sales
):
    feature_schema = "neighborhood string, grlivarea long, totalbsmtsf double"
    rows = [(key, "a", 990 + key % 2 * 20, 0.0, key) for key in range(300)] + [
        (300, "a", 1000, 0.0, None)
    ]
    rows += [(301, "b", 5, 0.0, 10), (302, "b", 9, 0.0, 15), (303, None, 1000, 0.0, 1)]
    listings_df = table(
        spark,
        f"listing_id long, {feature_schema}",
        [(1, "a", 1000, None), (2, "b", -9999, 0.0), (3, None, 1000, 0.0)],
    )
    result_df = comparable_sales(
        table(spark, f"id long, {feature_schema}, saleprice long", rows),
        listings_df,
        SPEC,
        3,
        strip_sales,
    )
    assert sorted(
        collect_tuples(
            result_df.select("listing_id", "place", "house_id", "comparable_price")
        )
    ) == [
        (1, 1, 299, 298.0),
        (1, 2, 298, 298.0),
        (1, 3, 297, 298.0),
        (2, 1, 301, 12.5),
        (2, 2, 302, 12.5),
    ]
