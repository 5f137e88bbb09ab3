"""Value at risk takes the exact number of worst days."""

from __future__ import annotations

import pytest

from tickwise.operators.portfolio import portfolio_value_at_risk


def test_number_of_tail_days(spark):
    sizes = {19: 1, 20: 1, 21: 2, 40: 2, 100: 5}
    rows = [(n, float(k - n)) for n in sizes for k in range(n)]  # returns from -n up to -1
    found = portfolio_value_at_risk(spark.createDataFrame(rows, "portfolio_id long, portfolio_return double")).collect()
    for r in found:
        n = r["portfolio_id"]
        worst = [float(n - k) for k in range(sizes[n])]
        assert (r["n_days"], r["var_95"]) == (n, worst[-1])
        assert r["expected_shortfall_95"] == pytest.approx(sum(worst) / len(worst))
