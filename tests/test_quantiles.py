"""Tests for exact quantiles and moments, using NumPy as the reference."""

import numpy as np
import pytest

from pricewright.operators.quantiles import QUARTILES, compute_bin_splits, summarize
from tests.support import table

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "textbook": np.array([1, 2, 3, 10]),
    "single": np.array([4.5]),
    "constant": np.full(50, 0.1),
    "normal": RNG.normal(size=20_001),
    "narrow": 1e12 + RNG.integers(0, 5000, size=3000),
    "neighbouring doubles": np.append(
        1 + RNG.integers(0, 900, size=2000) * 2.0**-52, [1.0001, 1 + 1e-8, 1 + 1e-12]
    ),
    "tiny": RNG.normal(size=500) * 1e-150,
    "many magnitudes": RNG.choice([-1, 1], size=999)
    * 10 ** RNG.uniform(-100, 100, size=999),
    "one hot value": np.append(np.full(1000, 123456.0), 123456 + RNG.normal(size=2000)),
    "zeros of both signs": np.array([-0.0, 0.0, -0.0, 0.0, 5e-324, -1.0]),
    None: np.array([7.0, 9.0]),
}
PROBABILITIES = {"least": 0.0, **QUARTILES, "p99": 0.99, "most": 1.0}


@pytest.mark.usefixtures("either_size")
def test_grouped_summary_matches_numpy_for_each_distribution(spark):
    rows = [
        (name, float(value))
        for name, sample in DISTRIBUTIONS.items()
        for value in sample
    ]
    df = table(
        spark, "shape string, value double", [*rows, ("normal", None), ("empty", None)]
    ).repartition(5)
    summaries = {
        row["shape"]: row
        for row in summarize(df, ["value"], ["shape"], PROBABILITIES).collect()
    }

    for name, sample in DISTRIBUTIONS.items():
        row = summaries[name]
        expected = np.quantile(sample, list(PROBABILITIES.values()))
        np.testing.assert_allclose(
            [row[label] for label in PROBABILITIES],
            expected,
            rtol=1e-15,
            err_msg=str(name),
        )
        assert (row.n, row.n_missing) == (len(sample), int(name == "normal"))
        assert (row.min_value, row.max_value) == (sample.min(), sample.max())
        assert row["mean"] == pytest.approx(sample.mean(), rel=1e-9, abs=0)
        assert row.squares / row.n == pytest.approx(
            sample.var() if np.ptp(sample) else 0, rel=1e-6, abs=0
        )
    assert (
        summaries["empty"].n,
        summaries["empty"].n_missing,
        summaries["empty"]["median"],
    ) == (0, 1, None)


def test_median_is_exact_for_values_near_max_double(spark):
    sample = np.concatenate([RNG.uniform(1e300, 1e308, size=200), [-1e305, 3.0]])
    df = table(spark, "value double", sample.tolist())
    assert summarize(df, ["value"]).first()["median"] == pytest.approx(
        np.median(sample), rel=1e-15
    )


def test_weights_are_equivalent_to_repeated_rows(spark):
    sample = 50_000 + RNG.normal(size=400)
    weights = RNG.integers(1, 9, size=400)
    df = table(spark, "value double, copies long", list(zip(sample, weights)))
    row = summarize(df, ["value"], quantiles=QUARTILES, weight="copies").first()
    repeated = np.repeat(sample, weights)
    assert [row.q1, row["median"], row.q3] == pytest.approx(
        np.quantile(repeated, [0.25, 0.5, 0.75]), rel=1e-15
    )
    assert (row.n, row.squares / row.n) == (
        len(repeated),
        pytest.approx(repeated.var()),
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        summarize(
            table(spark, "key int, value double", []), ["value"], ["key"]
        ).collect()
        == []
    )


def test_bin_splits_separate_clustered_values_despite_outlier(spark):
    sample = np.append(-0.03 + RNG.normal(size=4000) * 1e-9, 60.0)
    df = table(spark, "x double", sample.tolist())
    splits = compute_bin_splits(df, {"x": 16})
    bin_counts = np.bincount(np.searchsorted(splits["x"], sample, side="right"))
    assert bin_counts.max() < 0.17 * len(sample)
    assert compute_bin_splits(df.repartition(7), {"x": 16}) == splits


def test_high_frequency_value_gets_its_own_bin(spark):
    sample = np.append(np.arange(1000.0), np.full(500, 400.0))
    bins = np.searchsorted(
        compute_bin_splits(table(spark, "x double", sample.tolist()), {"x": 8})["x"],
        sample,
        side="right",
    )
    assert set(sample[bins == bins[-1]]) == {400.0}
