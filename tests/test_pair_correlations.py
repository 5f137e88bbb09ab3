"""Correlations of holdings, whatever blocks their symbols fall into."""

from __future__ import annotations

import datetime as d
import statistics

import pytest

from tickwise.operators import portfolio


@pytest.mark.parametrize("block_symbols", [2, 256])
def test_every_pair_of_a_portfolio_once(spark, block_symbols):
    series = {"A": [0.1, -0.2, 0.3, 0.1], "B": [0.2, 0.1, None, 0.4], "C": [0.1] * 4, "D": [None, None, None, 0.2], "E": [-0.1, 0.2, -0.3, -0.1], "F": [None] * 4}
    rows = [(s, d.date(2026, 1, i + 1), r) for s, values in series.items() for i, r in enumerate(values)]
    returns = spark.createDataFrame(rows, "symbol string, trade_date date, daily_return double")
    holdings = spark.createDataFrame([(1, s) for s in "FEDCBAA"] + [(2, "D"), (2, "F"), (2, "X")], "portfolio_id long, symbol string")
    found = portfolio.portfolio_pair_correlations(holdings, returns, block_symbols)
    want = {}
    for p, held in ((1, "ABCDEF"), (2, "DF")):
        for a in held:
            for b in held[held.index(a) + 1 :]:
                both = [(x, y) for x, y in zip(series[a], series[b]) if x is not None and y is not None]
                known = len(both) > 1 and all(len(set(side)) > 1 for side in zip(*both))
                want[p, a, b] = len(both), pytest.approx(statistics.correlation(*zip(*both))) if known else None
    got = found.collect()
    assert len(got) == len(want)
    assert {(r["portfolio_id"], r["symbol_a"], r["symbol_b"]): (r["n_common"], r["correlation"]) for r in got} == want
