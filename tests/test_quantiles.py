"""Approximate return quantiles stay within the allowed rank error of the exact ones."""

from __future__ import annotations

import math

import pytest

from tickwise.plans import analytics

LEVELS = {"q01": 0.01, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_quantiles_within_rank_tolerance(spark, folder_fixture, request):
    folder = request.getfixturevalue(folder_fixture)
    returns = analytics.daily_returns(spark, folder).where("daily_return IS NOT NULL").toPandas()
    got = analytics.return_quantiles_approx(spark, folder).toPandas().set_index("symbol")
    by_symbol = {s: sorted(g["daily_return"]) for s, g in returns.groupby("symbol")}
    assert set(got.index) == set(by_symbol)
    for symbol, values in by_symbol.items():
        n = len(values)
        assert got.loc[symbol, "n_returns"] == n
        slack = math.ceil(0.01 * n)
        for col, p in LEVELS.items():
            exact = max(1, math.ceil(p * n))
            allowed = set(values[max(0, exact - 1 - slack) : min(n, exact + slack)])
            assert got.loc[symbol, col] in allowed, (symbol, col)
