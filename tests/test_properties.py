"""Properties of the return and anomaly jobs on random bars, against a brute-force version."""

from __future__ import annotations

import datetime as d

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.operators import bars as B
from tickwise.operators import returns

SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume bigint, dt date"
START = d.date(2026, 1, 1)

bar = st.tuples(
    st.sampled_from(["A", "0412345", "ZQIX"]),
    st.integers(0, 40),
    st.one_of(st.none(), st.just(0.0), st.floats(90, 110, allow_nan=False).map(lambda x: round(x, 2))),
    st.integers(0, 1000),
    st.integers(0, 3),
)


def brute_force(rows: list[tuple]) -> pd.DataFrame:
    """The anomaly rules written out with pandas, one symbol at a time."""
    newest: dict[tuple, tuple] = {}
    for sym, day, close, vol, snap in rows:
        key = (sym, day)
        if key not in newest or snap > newest[key][2]:
            newest[key] = (close, vol, snap)
    out = []
    for sym in sorted({k[0] for k in newest}):
        series = sorted((k[1], v) for k, v in newest.items() if k[0] == sym)
        for i, (day, (close, vol, _)) in enumerate(series):
            if i == 0:
                continue
            prev = series[i - 1][1][0]
            if prev is None:
                continue
            ret = None if close is None or prev == 0 else close / prev - 1
            window = [v[1] for _, v in series[max(0, i - 20) : i]]
            base = sum(window) / len(window)
            mult = None if base == 0 else vol / base
            big = int(ret is not None and abs(ret) > 0.05)
            spike = int(mult is not None and mult > 3)
            if big or spike:
                out.append((sym, START + d.timedelta(days=day), close, vol, ret, mult, big, spike))
    return pd.DataFrame(out, columns=["symbol", "trade_date", "close_price", "volume", "daily_return", "volume_multiple", "flag_big_move", "flag_vol_spike"])


def _frame(spark, rows, partitions):
    data = [(s, START + d.timedelta(days=day), c, c, c, c, v, START + d.timedelta(days=100 + snap)) for s, day, c, v, snap in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


def _consistent(rows):
    """Rows equal in (symbol, date, dt) are copies, as the bar lake promises."""
    seen = {}
    out = []
    for r in rows:
        key = (r[0], r[1], r[4])
        seen.setdefault(key, r)
        out.append(seen[key])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=60), st.integers(1, 5))
def test_anomalies_match_brute_force_for_any_partitioning(spark, rows, partitions):
    rows = _consistent(rows)
    got = returns.anomalies(_frame(spark, rows, partitions)).toPandas()
    want = brute_force(rows)
    key = ["symbol", "trade_date"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert list(got["symbol"]) == list(want["symbol"])
    assert list(got["flag_big_move"]) == list(want["flag_big_move"])
    assert list(got["flag_vol_spike"]) == list(want["flag_vol_spike"])


def test_boundary_return_of_exactly_five_percent_in_doubles_is_flagged(spark):
    rows = [("A", 0, 100.0, 10, 0), ("A", 1, 105.0, 10, 0)]
    got = returns.anomalies(_frame(spark, rows, 1)).collect()
    assert len(got) == 1 and got[0]["flag_big_move"] == 1


def test_latest_returns_are_newest_first(spark):
    rows = [("A", i, 100.0 + i, 10, 0) for i in range(15)] + [("B", 3, 1.0, 1, 0)]
    daily = returns.daily_returns(_frame(spark, rows, 3))
    got = [r["trade_date"] for r in returns.latest_returns(daily, "A", 10).collect()]
    assert got == sorted(got, reverse=True) and len(got) == 10
    assert got[0] == START + d.timedelta(days=14)


def test_preview_is_ordered_by_symbol_then_date(spark):
    rows = [("B", 2, 1.0, 1, 0), ("A", 5, 1.0, 1, 0), ("A", 1, 1.0, 1, 0), ("C", 0, 1.0, 1, 0)]
    got = B.preview_bars(_frame(spark, rows, 2), (START + d.timedelta(days=100)).isoformat(), 3).collect()
    assert [(r["symbol"], r["date"].day) for r in got] == [("A", 2), ("A", 6), ("B", 3)]
