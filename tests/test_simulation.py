"""Simulated losses against their exact distribution, on returns made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter

from tickwise.operators.simulation import simulated_loss

SCHEMA = "portfolio_id long, trade_date date, portfolio_return double"


def _rows(portfolio: int, returns: list[float | None]) -> list[tuple]:
    return [(portfolio, dt.date(2024, 1, 1) + dt.timedelta(days=k), r) for k, r in enumerate(returns)]


def _chances(returns: list[float], horizon: int) -> list[tuple[float, float]]:
    """Every loss over the horizon with its chance."""
    found = []
    for drawn in itertools.combinations_with_replacement(range(len(returns)), horizon):
        ways = math.factorial(horizon) / math.prod(math.factorial(n) for n in Counter(drawn).values())
        found.append((1 - math.prod(1 + returns[k] for k in drawn), ways / len(returns) ** horizon))
    return found


def test_loss_lies_within_the_allowed_chances(spark):
    series = {1: [0.01, -0.02, 0.03, -0.05, 0.0], 2: [-0.01], 3: [0.02, -0.3], 4: [-1.5, 0.1, 0.2], 5: [0.01] * 6 + [-0.08]}
    rows = [row for k, returns in series.items() for row in _rows(k, returns)] + _rows(6, [None])
    got = {r["portfolio_id"]: r for r in simulated_loss(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: r["n_days"] for k, r in got.items()} == {k: len(returns) for k, returns in series.items()}
    for k, returns in series.items():
        value, chances = got[k]["loss_var"], _chances(returns, 10)
        assert sum(p for loss, p in chances if loss > value + 1e-9) <= 0.012
        assert sum(p for loss, p in chances if loss >= value - 1e-9) >= 0.008


def test_order_and_partitions_of_rows_do_not_matter(spark):
    rows = _rows(1, [0.001 * ((7 * k) % 11 - 5) for k in range(50)]) + _rows(2, [0.1, -0.1])
    one = simulated_loss(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    other = simulated_loss(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)).collect()
    assert sorted(one) == sorted(other)
    assert simulated_loss(spark.createDataFrame([], SCHEMA)).collect() == []
