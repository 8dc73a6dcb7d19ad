"""Check that every query with a SQL equivalent matches its DuckDB reference statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from pricewright.queries import catalog
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    settings,
    sql,
    collect_tuples,
)

QUERIES = catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(module := f"{query.__module__}_sql")
    if (statement := getattr(import_module(module), name.upper(), None))
}
# Together, these queries cover every join and row-numbering step whose strategy depends on table size.
SIZE_DEPENDENT = (
    "csv_bad_lines",
    "neighborhood_price_summary",
    "numeric_correlations",
    "category_dictionary",
    "label_encode",
    "transform_listings",
    "feature_drift",
    "neighborhood_models",
    "yearly_backtest",
    "model_leaderboard",
    "blend_valuations",
    "comparable_sales",
    "merge_amendments",
    "refresh_scaler_stats",
    "stream_score_listings",
    "stream_unseen_categories",
)


def query_futures(request, spark, data_dir):
    """Run the queries whose tests use the calling fixture and return their completed futures by name.

    The tables are small enough to run several queries concurrently.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, collect_tuples(result_df)

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def ordinary_results(request, spark, small_dir):
    return query_futures(request, spark, small_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    return query_futures(request, spark, odd_dir)


@pytest.fixture(scope="module")
def shuffled_results(request, spark, odd_dir):
    with settings(spark, LARGE_SCALE_SETTINGS):
        return query_futures(request, spark, odd_dir)


def assert_query_matches_sql(futures, name, data_dir):
    columns, rows = futures[name].result()
    expected = sql(data_dir, STATEMENTS[name])
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_data(ordinary_results, small_dir, name):
    assert_query_matches_sql(ordinary_results, name, small_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_data(odd_results, odd_dir, name):
    assert_query_matches_sql(odd_results, name, odd_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_when_tables_are_too_large_to_broadcast(
    shuffled_results, odd_dir, name
):
    assert_query_matches_sql(shuffled_results, name, odd_dir)
