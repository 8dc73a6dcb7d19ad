"""Tests for column expressions."""

import csv
import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright.functions import csv_fields
from pricewright.functions.binning import EqualWidthBins
from pricewright.functions.columns import column, lookup_by_group
from pricewright.functions.numeric import as_number, clamp_nonnegative, round_half_even
from pricewright.functions.periods import month_start, week_start
from tests.support import NAN, table, collect_tuples


def apply(spark, data_type, inputs, column_fn):
    return [
        value
        for (value,) in table(spark, f"x {data_type}", inputs)
        .select(column_fn(F.col("x")))
        .collect()
    ]


def test_rounding_is_half_even_on_the_scaled_double(spark):
    rounded = apply(
        spark,
        "double",
        [0.125, 0.165, 0.175, 2.675, 0.285, 1.015, None],
        round_half_even,
    )
    assert rounded == [0.12, 0.16, 0.18, 2.68, 0.28, 1.01, None]


def test_clamping_preserves_missing_values(spark):
    clamped = apply(
        spark,
        "double",
        [-5.0, 0.0, 2.5, None, NAN],
        lambda x: clamp_nonnegative(as_number(x)),
    )
    assert clamped == [0.0, 0.0, 2.5, None, None]


def test_column_resolves_names_with_special_characters(spark):
    df = table(spark, "x int", [4]).toDF("a.b `c`")
    assert collect_tuples(df.select(column("a.b `c`"))) == [(4,)]


def test_lookup_by_group_preserves_full_precision(spark):
    constants = {"it's \"\\": 0.1 + 0.2, "🏡": -1e-300}
    actual = apply(
        spark,
        "string",
        [*constants, "other", None],
        lambda _: lookup_by_group("x", constants, "double"),
    )
    assert actual == [0.1 + 0.2, -1e-300, None, None]


def test_periods_start_at_midnight_in_any_time_zone(spark):
    timestamps = [
        "2025-03-30 23:59:59.999999",
        "2025-03-31 00:00:00",
        "2025-04-01 00:00:00",
    ]
    weeks = apply(
        spark, "string", timestamps, lambda x: week_start(x.cast("timestamp_ntz"))
    )
    months = apply(
        spark, "string", timestamps, lambda x: month_start(x.cast("timestamp_ntz"))
    )
    assert weeks == [date(2025, 3, 24), date(2025, 3, 31), date(2025, 3, 31)]
    assert months == [date(2025, 3, 1), date(2025, 3, 1), date(2025, 4, 1)]


@pytest.mark.parametrize(
    ("low", "high"), [(0.0, 0.1), (900.0, 999.9), (-7.0, 23.0), (1e9, 1e9 + 1)]
)
def test_binning_matches_numpy_at_and_near_bin_edges(spark, low, high):
    bins = EqualWidthBins.spanning(low, high)
    boundary_values = (
        math.nextafter(edge, toward)
        for edge in bins.edges
        for toward in (-math.inf, edge, math.inf)
    )
    inputs = [value for value in boundary_values if low <= value <= high]
    counts, edges = np.histogram(inputs, bins=30)
    assert bins.edges == edges.tolist()
    assert (
        np.bincount(apply(spark, "double", inputs, bins.index)).tolist()
        == counts.tolist()
    )


def test_out_of_range_values_are_clamped_to_first_and_last_bins(spark):
    assert apply(
        spark, "double", [-1e300, 1e300, None], EqualWidthBins(0.0, 1.0).index
    ) == [0, 29, None]


FIELD_TEXTS = st.text(alphabet='ab ,"\\\t#é🏡', max_size=6)


def build_csv_line(fields):
    def format_field(text, force_quotes):
        return (
            '"' + text.replace('"', '""') + '"'
            if force_quotes or set(text) & set(',"')
            else text
        )

    return ",".join(format_field(*field) for field in fields)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.tuples(FIELD_TEXTS, st.booleans()), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_field_splitting_matches_stdlib_csv_reader(spark, records):
    lines = [build_csv_line(fields) for fields in records]
    expected = list(csv.reader(lines))
    assert apply(spark, "string", lines, csv_fields.split_fields) == expected
    assert apply(spark, "string", lines, csv_fields.count_fields) == [
        len(fields) for fields in expected
    ]


def test_split_fields_keeps_very_long_quoted_field_intact(spark):
    line = '1,"' + 'a,""' * 200_000 + '",2'
    assert apply(spark, "string", [line], csv_fields.split_fields) == [
        ["1", 'a,"' * 200_000, "2"]
    ]


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    valid = {"7": 7.0, " -1.5e3 ": -1500.0, "+.5": 0.5, "2.": 2.0, "1E-999": 0.0}
    invalid = [
        "1d",
        "2f",
        "0x10",
        "Infinity",
        "NaN",
        "1e999",
        "1 2",
        "1,5",
        "\t1",
        "1\n",
        "١",
        ".",
        "e5",
        "",
        None,
    ]
    parsed = apply(spark, "string", [*valid, *invalid], csv_fields.parse_number)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_missing_markers_are_matched_exactly(spark):
    assert all(
        apply(
            spark, "string", [*csv_fields.MISSING_MARKERS, None], csv_fields.is_missing
        )
    )
    assert not any(
        apply(spark, "string", [" ", " NA", "na", "none", "0"], csv_fields.is_missing)
    )
