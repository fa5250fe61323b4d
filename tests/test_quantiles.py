import math

import numpy as np
import pytest

from tests.support import collect_sorted
from tripmill.operators import quantiles as quantiles_module
from tripmill.operators.quantiles import (
    grouped_quantiles,
    compute_quantiles,
    find_values_at_ranks,
)
from tripmill.operators.subsets import Subsets
from tripmill.runtime import create_small_dataframe

PROBABILITIES = (0.0, 0.01, 0.25, 0.5, 0.995, 1.0)
RNG = np.random.default_rng(1)
SAMPLE_COLUMNS = {
    "wild": np.append(RNG.normal(-73.97, 0.03, 2996), [0, 1e9, -1.7e308, 1.7e308]),
    "hot": np.append(RNG.normal(0, 1, 2000), [0.25] * 1000),
    "adjacent": 1 + np.arange(3000) * math.ulp(1),
    "tiny": np.arange(-1500, 1500) * math.ulp(0),
    "constant": np.full(3000, -0.0),
    "gappy": np.where(np.arange(3000) % 3, np.nan, RNG.lognormal(0, 4, 3000)),
}


@pytest.fixture
def table(spark, monkeypatch):
    """Build edge-case columns; a low CELLS_PER_SCAN forces as many scans as a huge table needs."""
    monkeypatch.setattr(quantiles_module, "CELLS_PER_SCAN", 64)
    schema = ", ".join(["row_id long", *(f"{name} double" for name in SAMPLE_COLUMNS)])
    return create_small_dataframe(
        spark, zip(range(3000), *SAMPLE_COLUMNS.values(), strict=True), schema
    )


@pytest.mark.parametrize("guess", [None, (1e6, 2e6), (-math.inf, math.inf)])
def test_quantiles_are_exact_regardless_of_initial_guess(table, guess):
    range_hints = dict.fromkeys(SAMPLE_COLUMNS, [guess]) if guess else None
    [result] = compute_quantiles(
        table, list(SAMPLE_COLUMNS), PROBABILITIES, likely=range_hints
    )
    for name, values in SAMPLE_COLUMNS.items():
        sorted_values, stats = np.sort(values[~np.isnan(values)]), result[name]
        assert (stats.size, stats.n_missing) == (
            len(sorted_values),
            len(values) - len(sorted_values),
        )
        assert all(value == sorted_values[rank] for rank, value in stats.values.items())
        expected = np.quantile(sorted_values, PROBABILITIES)
        assert list(map(stats.quantile, PROBABILITIES)) == pytest.approx(
            expected, rel=1e-11
        )


def test_quantiles_handle_overlapping_and_empty_subsets(table):
    ranges = [(0, None), (100, 2500), (2000, 2001), (50, 50), (90, 10)]
    results = compute_quantiles(table, ["hot"], [0.3], Subsets.of_ranges(ranges))
    subsets = [SAMPLE_COLUMNS["hot"][start:end] for start, end in ranges]
    expected = [
        pytest.approx(np.quantile(subset, 0.3)) if len(subset) else None
        for subset in subsets
    ]
    assert [result["hot"].quantile(0.3) for result in results] == expected


def test_approximate_quantiles_are_within_rank_error(table):
    [result] = compute_quantiles(table, ["wild"], [0.4], rank_error=0.02)
    assert (
        SAMPLE_COLUMNS["wild"] < result["wild"].quantile(0.4)
    ).mean() == pytest.approx(0.4, abs=0.021)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("long", [-(2**63), -1, 0, *range(2**62, 2**62 + 9), 2**63 - 1]),
        ("double", [-math.inf, -math.inf, -1e308, 1.0, 2.0, 3.0, 1e308, math.inf]),
    ],
)
def test_find_values_at_ranks_handles_numeric_type_limits(spark, kind, values):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {kind}")
    [result] = find_values_at_ranks(df, ["x"], range)
    assert result["x"].values == dict(enumerate(values))


def test_quantile_at_integer_rank_returns_exact_value(spark):
    [result] = compute_quantiles(spark.range(101), ["id"], [0.07])
    assert result["id"].quantile(0.07) == 7


def test_grouped_quantiles_skip_missing_values(spark):
    rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("a", 3.0),
        ("a", 3.0),
        ("a", math.nan),
        ("b", None),
    ]
    df = create_small_dataframe(spark, [*rows, (None, 5.0)], "group string, x double")
    quantiles_df = grouped_quantiles(
        df, ["group"], "x", {"low": 0.25, "median": 0.5, "top": 1.0}
    )
    assert collect_sorted(quantiles_df) == [
        (None, 1, 5.0, 5.0, 5.0),
        ("a", 4, 1.0, 2.0, 3.0),
    ]
