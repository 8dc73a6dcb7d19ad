"""Tests that run queries on small input tables and check them against hand-computed results."""

import math
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.types import StructType

from pricewright.queries import catalog
from pricewright.sources.tables import SCHEMAS
from tests.support import NAN, assert_same_rows, collect_tuples, write_rows

LN2 = math.log(2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner. Each input table is given as column names followed by rows; omitted columns are null."""

    def run_query(query_name, **tables):
        for table_name, (columns, *rows) in tables.items():
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            write_rows(
                tmp_path / f"{table_name}.parquet",
                StructType.fromDDL(SCHEMAS[table_name]),
                records,
            )
        return collect_tuples(catalog()[query_name](spark, str(tmp_path)))

    return run_query


def make_datetime(day, month=1):
    return datetime(2025, month, day)


ESTIMATE_COLUMNS = "estimate_id listing_id valuer_id estimated_at amount"
CLOSING_COLUMNS = "listing_id closed_at saleprice"
VALUERS = ["valuer_id valuer_name", (1, "first"), (2, "second"), (3, "silent")]
HOUSE_COLUMNS = "id grlivarea totalbsmtsf neighborhood housestyle saledate saleprice"


def make_factorial_houses(price_fn, year=2020):
    """Build rows for a two-level full factorial design over the standard features, so they are uncorrelated."""
    combinations = enumerate(
        product((1000, 2000), (0.0, 500.0), "ab", "xy"), start=year * 100
    )
    return [
        (house_id, *features, date(year, 7, 1), price_fn(*features))
        for house_id, features in combinations
    ]


def hundred_a_foot(area, *_):
    return 100 * area - 1


def with_an_interaction(area, basement, neighborhood, style):
    """Return a price of 110 per square foot plus a +/-20,000 interaction term that a linear model cannot fit."""
    return 110 * area + (20_000 if (basement == 0) == (style == "x") else -20_000)


def test_prediction_summary(run):
    estimates = [
        (1, 1, -5.0),
        (2, 1, 10.0),
        (2, 1, 10.0),
        (3, 1, 20.0),
        (4, 1, NAN),
        (5, 2, None),
    ]
    actual = run(
        "prediction_summary", estimates=["estimate_id valuer_id amount", *estimates]
    )
    assert_same_rows(
        actual, [(1, 3, 1, 1, 0.0, 20.0, 10.0), (2, 0, 1, 0, None, None, None)]
    )


def test_rmsle_by_valuer(run):
    estimates = [
        (1, 1, 1, make_datetime(9), -5.0),
        (2, 2, 1, make_datetime(1), 200.0),
        (3, 3, 1, make_datetime(1), 9.0),
        (4, 1, 2, make_datetime(1), NAN),
    ]
    actual = run(
        "rmsle_by_valuer",
        estimates=[
            ESTIMATE_COLUMNS,
            *estimates,
            estimates[0],
            (5, 1, 7, make_datetime(1), 1.0),
            (6, 8, 2, make_datetime(1), 1.0),
        ],
        closings=[
            CLOSING_COLUMNS,
            (1, make_datetime(5), 100),
            (1, make_datetime(5), 100),
            (2, make_datetime(5), 200),
            (3, make_datetime(5), None),
        ],
        valuers=VALUERS,
    )
    expected = [
        (1, 2, 1, math.log(101) / math.sqrt(2), 3.26),
        (2, 0, 1, None, None),
        (3, 0, 0, None, None),
    ]
    assert_same_rows(actual, expected)


def test_leaderboard_ignores_estimate_at_closing_time_and_ties_after_rounding(run):
    # ln(1.11) = 0.104 and ln(1.105) = 0.0998 both round to 0.10.
    first_valuer_rows = [
        (1, 1, 1, make_datetime(4), 7.0),
        (2, 1, 1, make_datetime(4), 1109.0),
        (3, 1, 1, make_datetime(5), 999.0),
    ]
    second_valuer_rows = [
        (4, 1, 2, make_datetime(3), 1104.0),
        (5, 1, 2, make_datetime(4), NAN),
        (6, 1, 2, make_datetime(2), 5.0),
    ]
    actual = run(
        "model_leaderboard",
        estimates=[ESTIMATE_COLUMNS, *first_valuer_rows, *second_valuer_rows],
        closings=[CLOSING_COLUMNS, (1, make_datetime(5), 999)],
        valuers=VALUERS,
    )
    assert_same_rows(actual, [(1, "first", 1, 0.1, 1), (2, "second", 1, 0.1, 2)])


def test_best_model_uses_neighborhood_from_latest_listing_event(run):
    estimates = [
        (1, 1, 1109.0),
        (1, 2, 1104.0),
        (2, 1, 1999.0),
        (2, 2, 999.0),
        (3, 1, 999.0),
    ]
    events = [
        (9, 1, make_datetime(1), "old"),
        (1, 1, make_datetime(2), ""),
        (2, 2, make_datetime(1), "hill"),
        (3, 3, make_datetime(1), None),
    ]
    actual = run(
        "best_model_by_neighborhood",
        estimates=[
            "estimate_id listing_id valuer_id amount",
            *(
                (estimate_id, *estimate)
                for estimate_id, estimate in enumerate(estimates)
            ),
        ],
        closings=[
            CLOSING_COLUMNS,
            *((listing_id, make_datetime(5), 999) for listing_id in (1, 2, 3)),
        ],
        listings=["event_id listing_id event_time neighborhood", *events],
    )
    assert_same_rows(actual, [("", 1, 0.1, 1, 2), ("hill", 2, 0.0, 1, 2)])


def test_blend_corrects_bias_and_weights_by_inverse_variance(run):
    # The log2 errors are 0 and 2 for the first valuer and -2 and 2 for the second: biases 1 and 0, variances 1 and 4.
    valuations = [
        (1, 1, 999.0),
        (2, 1, 3999.0),
        (1, 2, 249.0),
        (2, 2, 3999.0),
        (1, 3, 5.0),
        (3, 1, 1999.0),
        (3, 2, 31999.0),
    ]
    estimates = [
        (estimate_id, listing_id, valuer_id, make_datetime(1), amount)
        for estimate_id, (listing_id, valuer_id, amount) in enumerate(valuations)
    ]
    actual = run(
        "blend_valuations",
        estimates=[ESTIMATE_COLUMNS, *estimates, (9, 1, 1, make_datetime(5), 1.0)],
        closings=[
            CLOSING_COLUMNS,
            (1, make_datetime(5), 999),
            (2, make_datetime(31, 5), 999),
            (3, make_datetime(1, 6), 7),
        ],
    )
    assert_same_rows(
        actual,
        [
            (1, 2, 1000 * 2**-1.2 - 1, True, 999),
            (2, 2, 1000 * 2**1.2 - 1, True, 999),
            (3, 2, 1999.0, False, 7),
        ],
    )


def test_scaler_stats_reflect_delete_and_reinsert(run):
    actual = run(
        "refresh_scaler_stats",
        houses=["id grlivarea", (1, 10), (2, 40), (3, None)],
        amendments=[
            "change_id changed_at is_delete id grlivarea",
            (2, make_datetime(9), True, 2, None),
            (1, make_datetime(1, 3), False, 2, 16),
        ],
    )
    expected = [
        (date(2025, 1, 1), "grlivarea", 2, 1, 10.0, 10.0, 1.0),
        (date(2025, 3, 1), "grlivarea", 3, 1, 13.0, 13.0, math.sqrt(6)),
        (date(2025, 1, 1), "lotarea", 2, 2, None, None, None),
        (date(2025, 3, 1), "lotarea", 3, 3, None, None, None),
    ]
    assert_same_rows(
        [row for row in actual if row[1] in ("grlivarea", "lotarea")], expected
    )


def test_price_summary_preserves_integer_precision_of_min_and_max(run):
    large_price = 2**53 + 1
    prices = [("a", 1), ("a", 2), ("a", 3), ("a", 10), ("A", None), (None, large_price)]
    actual = run(
        "neighborhood_price_summary", houses=["neighborhood saleprice", *prices]
    )
    expected = [
        ("a", 4, 4, 1, 10, 4.0, 2.5, math.sqrt(50 / 3)),
        ("A", 1, 0, None, None, None, None, None),
        (
            None,
            1,
            1,
            large_price,
            large_price,
            float(large_price),
            float(large_price),
            None,
        ),
    ]
    assert_same_rows(actual, expected)


def test_neighborhood_model_requires_thirty_rows_and_non_collinear_features(run):
    def make_neighborhood_rows(name, count, basement_fn):
        return [
            (name, n, float(basement_fn(n)), 500 + 70 * n + 20 * basement_fn(n))
            for n in range(count)
        ]

    rows = [
        *make_neighborhood_rows("enough", 30, lambda n: n % 4),
        *make_neighborhood_rows("few", 29, lambda n: n % 4),
        *make_neighborhood_rows("tied", 30, lambda n: 2 * n),
    ]
    actual = run(
        "neighborhood_models",
        houses=["neighborhood grlivarea totalbsmtsf saleprice", *rows],
    )
    assert_same_rows(
        actual,
        [
            ("enough", 30, 500.0, 70.0, 20.0, 0.0),
            ("few", 29, *[None] * 4),
            ("tied", 30, *[None] * 4),
        ],
    )


@pytest.mark.parametrize(
    ("query", "cheap", "dear"),
    [
        ("neighborhood_price_levels", "a", "b"),
        ("quarterly_price_index", date(2020, 1, 1), date(2020, 4, 1)),
    ],
)
def test_price_levels_control_for_house_size(run, query, cheap, dear):
    # Each unit of area doubles the price. The second group is 2 units larger and 16 times as expensive, so it is
    # 4 times as expensive after controlling for size.
    groups = [("a", date(2020, 3, 31), 0, 1), ("b", date(2020, 4, 1), 2, 4)]
    rows = [
        (
            name,
            sale_date,
            base_area + area_offset,
            basement,
            price_level * 100 * 2 ** (base_area + area_offset),
        )
        for (name, sale_date, base_area, price_level), area_offset, basement in product(
            groups, (0, 1), (0.0, 1.0)
        )
    ]
    actual = run(
        query, houses=["neighborhood saledate grlivarea totalbsmtsf saleprice", *rows]
    )
    assert_same_rows(actual, [(cheap, 4, 0.25, 0.5), (dear, 4, 4.0, 2.0)])


def test_yearly_backtest_trains_only_on_prior_years(run):
    rates = {2018: 100, 2020: 200, 2021: 150}
    rows = [
        row
        for year, rate in rates.items()
        for row in make_factorial_houses(lambda area, *_, r=rate: r * area - 1, year)
    ]
    actual = run("yearly_backtest", houses=[HOUSE_COLUMNS, *rows])
    assert_same_rows(actual, [(2020, 16, 16, LN2, -LN2), (2021, 32, 16, 0.0, 0.0)])


def test_log_model_extrapolates_exponentially_and_raw_model_linearly(run):
    test_row = (1, 3000, 0.0, "a", "x", date(2024, 1, 1), 399_999)
    actual = run(
        "log_price_regression",
        houses=[HOUSE_COLUMNS, *make_factorial_houses(hundred_a_foot), test_row],
    )
    assert_same_rows(
        actual,
        [("raw", 16, 1, math.log(4 / 3), 299_999.0), ("log", 16, 1, 0.0, 399_999.0)],
    )


def test_error_by_segment(run):
    test_rows = [
        (1, 1000, 0.0, "a", "x", date(2024, 1, 1), 199_999),
        (2, 1000, 0.0, None, "x", date(2024, 1, 1), 49_999),
    ]
    actual = run(
        "error_by_segment",
        houses=[HOUSE_COLUMNS, *make_factorial_houses(hundred_a_foot), *test_rows],
    )
    shared_segments = [
        (*segment, 2, LN2, 0.0)
        for segment in (("housestyle", "x"), ("bldgtype", None), ("roofstyle", None))
    ]
    assert_same_rows(
        actual,
        [
            ("neighborhood", "a", 1, LN2, -LN2),
            ("neighborhood", None, 1, LN2, LN2),
            *shared_segments,
        ],
    )


def test_feature_search_ranks_exact_fits_first_and_breaks_ties_by_list_order(run):
    combinations = product(
        (1, 2),
        (1.0, 2.0),
        (1, 2),
        (1.0, 2.0),
        "ab",
        "ab",
        "ab",
        "ab",
        (date(2023, 12, 31), date(2024, 1, 1)),
    )
    rows = [
        (*features, 100 * features[2] + 300 * (features[7] == "b"))
        for features in combinations
    ]
    columns = "grlivarea totalbsmtsf lotarea garagearea neighborhood housestyle bldgtype roofstyle saledate saleprice"
    actual = sorted(
        run("feature_set_search", houses=[columns, *rows]), key=lambda row: row[-1]
    )
    numeric_pairs = [
        ("grlivarea", "lotarea"),
        ("totalbsmtsf", "lotarea"),
        ("lotarea", "garagearea"),
    ]
    exact_fits = [
        (*pair, categorical_col, "roofstyle", 256)
        for pair, categorical_col in product(
            numeric_pairs, ("neighborhood", "housestyle", "bldgtype")
        )
    ]
    assert (
        [row[:5] for row in actual if row[5] < 1e-9]
        == [row[:5] for row in actual[:9]]
        == exact_fits
    )
    assert [row[-1] for row in actual] == list(range(1, 37))


def test_predicted_vs_actual_grid(run):
    actual = run(
        "predicted_vs_actual_grid",
        houses=[HOUSE_COLUMNS, *make_factorial_houses(with_an_interaction)],
    )
    cells = [(75, 100, 20), (125, 100, -20), (200, 200, 20), (225, 200, -20)]
    assert_same_rows(
        actual,
        [
            (1000 * actual_bin, 1000 * predicted_bin, 4, 1000.0 * error)
            for actual_bin, predicted_bin, error in cells
        ],
    )


def test_largest_errors_ranks_by_relative_error_and_breaks_ties_by_lowest_id(run):
    actual = run(
        "largest_errors",
        houses=[HOUSE_COLUMNS, *make_factorial_houses(with_an_interaction)],
    )
    top_errors = [
        (1, 90, 110),
        (4, 90, 110),
        (0, 130, 110),
        (5, 130, 110),
        (9, 200, 220),
    ]
    expected = [
        (
            202_000 + row_index + id_offset,
            name,
            rank,
            1000 * price,
            1000.0 * prediction,
            math.log((1000 * prediction + 1) / (1000 * price + 1)),
        )
        for name, id_offset in (("a", 0), ("b", 2))
        for rank, (row_index, price, prediction) in enumerate(top_errors, start=1)
    ]
    assert_same_rows(actual, expected)


def test_table_shape(run):
    actual = run(
        "table_shape", houses=["id saleprice", *enumerate([5, 5, 5, 5, 5, 5, None])]
    )
    assert actual == [
        ("input", 7, 23),
        ("features", 7, 4),
        ("train", 4, 4),
        ("test", 2, 4),
    ]


def test_assemble_features(run):
    rows = [(1, 10, 7.0, "b", "x"), (2, None, NAN, "B", None), (3, 16, 7.0, None, "x")]
    actual = run(
        "assemble_features",
        houses=["id grlivarea totalbsmtsf neighborhood housestyle", *rows],
    )
    z_score = math.sqrt(1.5)
    assert_same_rows(
        actual,
        [
            (1, [-z_score, 0.0, 1.0, 0.0]),
            (2, [0.0, 0.0, 0.0, 0.0]),
            (3, [z_score, 0.0, 0.0, 0.0]),
        ],
    )


CSV_LINES = ["1,2,", '"a,""b""",5', " \t", "3", '4,"NA"', "5,1d", "6, 7 ", "8,9"]
CSV_TABLES = {
    "csv_sources": ["source_id header_line", (1, 'Id,"SalePrice"'), (2, None)],
    "csv_lines": [
        "line_id raw_line source_id",
        *((*line, 1) for line in reversed([*enumerate(CSV_LINES)])),
        (9, ",,,", 2),
    ],
}


def test_csv_bad_lines(run):
    errors = [
        (0, "surplus_fields", 3),
        (3, "short_line", 1),
        (4, "missing_target", 2),
        (5, "text_target", 2),
    ]
    assert_same_rows(
        run("csv_bad_lines", **CSV_TABLES),
        [(line_id, 1, *error, CSV_LINES[line_id]) for line_id, *error in errors],
    )


def test_head_preview(run):
    rows = [('a,"b"', "5"), ("3", None), ("4", None), ("5", "1d"), ("6", " 7 ")]
    expected = [
        (1, row_no, column_no, name, field)
        for row_no, row in enumerate(rows, start=1)
        for column_no, (name, field) in enumerate(
            zip(("Id", "SalePrice"), row), start=1
        )
    ]
    assert_same_rows(run("head_preview", **CSV_TABLES), expected)
