"""Splits, value-at-risk backtests and repaired holdings on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import investigation, portfolio, portfolio_risk, splits


def day(k: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=k)


def test_bars_before_a_split_are_restated(spark):
    closes = [100.0, 102.0, 51.0, 52.0, 156.0, None]
    bars = spark.createDataFrame(
        [("AB", day(k), c, c, c, c, 1000, day(9)) for k, c in enumerate(closes)],
        "symbol string, date date, open double, high double, low double, close double, volume long, dt date",
    )
    found = sorted(splits.split_candidates(bars).collect(), key=lambda r: r["trade_date"])
    assert [(r["trade_date"], r["split_ratio"], r["adjusted_return"]) for r in found] == [(day(2), 0.5, 0.0), (day(4), 3.0, 0.0)]
    adjusted = sorted(splits.split_adjusted_bars(bars).collect(), key=lambda r: r["date"])
    assert [r["factor"] for r in adjusted] == [1.5, 1.5, 3.0, 3.0, 1.0, 1.0]
    assert [r["close"] for r in adjusted] == [150.0, 153.0, 153.0, 156.0, 156.0, None]
    assert adjusted[0]["volume"] == pytest.approx(1000 / 1.5)


def test_risk_report_repairs_symbols_and_takes_out_splits(spark):
    closes = [100.0, 110.0, 55.0, 44.0]
    bars = spark.createDataFrame([("AB", day(k), c, c, c, c, 1000, day(9)) for k, c in enumerate(closes)], "symbol string, date date, open double, high double, low double, close double, volume long, dt date")
    listed = spark.createDataFrame([("AB",)], "symbol string")
    lines = [(1, 1, "ab ", 0.5), (2, 1, "AB", 0.5), (3, 1, "??", 1.0), (4, 2, "??", 1.0)]
    repaired = portfolio_risk.repair_holdings(spark.createDataFrame(lines, "holding_id long, portfolio_id long, symbol string, weight double"), listed)
    held = repaired.select("portfolio_id", F.col("resolved_symbol").alias("symbol"), "weight").where("symbol IS NOT NULL")
    report = portfolio_risk.risk_report(repaired, portfolio.portfolio_daily_returns(held, splits.split_free_returns(bars)))
    got = {r["portfolio_id"]: r for r in report.collect()}
    assert tuple(got[2])[1:] == (1, 1, 0, None, None, None, None, None)
    series = [0.1, 0.0, -0.2]
    deviation = statistics.stdev(series)
    want = (3, 1, 3, deviation * 252**0.5, statistics.mean(series) / deviation * 252**0.5, 0.2, 0.2, -0.2)
    assert tuple(got[1])[1:] == pytest.approx(want)


def test_backtest_uses_earlier_returns_only(spark):
    returns = [-0.01 * (k % 7) for k in range(40)] + [-0.2, 0.1]
    rows = spark.createDataFrame([(1, day(k), r) for k, r in enumerate(returns)] + [(2, day(0), 0.1)], "portfolio_id long, trade_date date, portfolio_return double")
    forecasts = portfolio_risk.value_at_risk_forecasts(rows, window=40)
    got = {r["trade_date"]: r["forecast"] for r in forecasts.where("portfolio_id = 1").collect()}
    assert got[day(39)] is None
    assert got[day(40)] == -sorted(returns[:40])[1] and got[day(41)] == -sorted(returns[1:41])[1]
    summary = {r["portfolio_id"]: tuple(r)[1:] for r in portfolio_risk.backtest(forecasts).collect()}
    assert summary == {1: (2, 1, 0.5, day(40)), 2: (0, 0, None, None)}


def test_risk_shares_sum_to_one(spark):
    returns = [("A", day(k), 0.01 * (k % 3)) for k in range(9)] + [("B", day(k), 0.02 * (k % 2)) for k in range(5)] + [("C", day(0), None)]
    holdings = [(1, "A", 0.4), (1, "A", 0.1), (1, "B", 0.5), (1, "C", 0.2), (2, "B", None), (3, "C", 1.0)]
    shares = portfolio_risk.risk_contributions(
        spark.createDataFrame(holdings, "portfolio_id long, symbol string, weight double"),
        spark.createDataFrame(returns, "symbol string, trade_date date, daily_return double"),
    ).collect()
    assert {(r["portfolio_id"], r["symbol"]): r["n_priced_days"] for r in shares} == {(1, "A"): 9, (1, "B"): 5}
    assert sum(r["risk_share"] for r in shares) == pytest.approx(1)


def test_holdings_match_up_to_case_and_spaces(spark):
    holdings = [(1, "AB"), (2, " ab "), (3, "xy"), (4, "A B"), (5, None), (6, "Xy")]
    rows = spark.createDataFrame([(i, 1, s, 0.5) for i, s in holdings], "holding_id long, portfolio_id long, symbol string, weight double")
    listed = spark.createDataFrame([("AB",), ("Xy",), ("XY",), (None,)], "symbol string")
    found = {r["holding_id"]: (r["match"], r["resolved_symbol"]) for r in portfolio_risk.repair_holdings(rows, listed).collect()}
    assert found == {
        1: ("exact", "AB"), 2: ("repaired", "AB"), 3: ("ambiguous", None), 4: ("unknown", None), 5: ("unknown", None), 6: ("exact", "Xy"),
    }


def test_latest_bars_tell_where_snapshots_differ(spark):
    values = [1.0, 2.0, None]
    rows = [("AB", day(i * 9 + j * 3 + k), 1.0, values[i], 1.0, values[j], k or None, day(40 + n)) for i in range(3) for j in range(3) for k in range(3) for n in range(2)]
    rows += [("AB", day(k), 1.0, 2.0 if k % 2 else None, 1.0, 1.0, k % 3 or None, day(50)) for k in range(27)]
    bars = spark.createDataFrame(rows + rows[:9], "symbol string, date date, open double, high double, low double, close double, volume long, dt date")
    marked = B.latest_bars_with_restatements(bars)
    assert {r["date"] for r in marked.where("restated").collect()} == {r["trade_date"] for r in B.snapshot_restatements(bars).collect()}
    assert sorted(map(str, marked.drop("restated").select(*bars.columns).collect())) == sorted(map(str, B.latest_bars(bars).collect()))


def test_investigation_groups_the_snapshots_twice(spark):
    bars = spark.createDataFrame([("AB", day(0), 1.0, 1.0, 1.0, 1.0, 1, day(9))], "symbol string, date date, open double, high double, low double, close double, volume long, dt date")
    instruments = spark.createDataFrame([("AB", "made-up name")], "symbol string, name string")
    plan = investigation.anomaly_investigation(bars, instruments)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 3  # once for the anomalies, once for the market and once for the names
