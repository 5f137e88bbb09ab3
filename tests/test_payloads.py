"""Classification and bar extraction of vendor responses, on small hand-made bodies.

All responses below are made up for the tests.
"""

from __future__ import annotations

import datetime as d

import pytest
from tickwise.operators import payloads as PL

GOOD = (
    '{"Meta Data": {"2. Symbol": "abc"}, "Time Series (Daily)": {'
    '"2026-01-06": {"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10.5", "5. volume": "12.9"},'
    '"2026-01-05": {"1. open": "9", "2. high": "10", "3. low": "8", "4. close": "nan", "5. volume": "1e3"},'
    '"2026-01-05": {"1. open": "9", "2. high": "10", "3. low": "8", "4. close": "9.5", "5. volume": "1000"}}}'
)
BAD_BARS = (
    '{"Time Series (Daily)": {'
    '"2026-02-30": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"},'
    '"2026-01-02": {"1. open": "1", "2. high": "1", "3. low": "1", "5. volume": "1"},'
    '"2026-01-03": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "abc", "5. volume": "1"},'
    '"2026-01-04": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "INF", "5. volume": "inf"},'
    '"2026-01-05": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "2", "5. volume": "3"}}}'
)

CASES = [
    ("OK1", GOOD, "ok", 2, 0),
    ("BAD", BAD_BARS, "ok", 5, 4),
    ("ERR", '{"Error Message": "Invalid API call."}', "api_error", 0, 0),
    ("NOTE", '{"Note": null, "Time Series (Daily)": {}}', "rate_limited", 0, 0),
    ("INFO", '{"Information": "upgrade"}', "no_series", 0, 0),
    ("EMPTYOBJ", "{}", "no_series", 0, 0),
    ("NULLSERIES", '{"Time Series (Daily)": null}', "empty_series", 0, 0),
    ("EMPTYSERIES", '{"Time Series (Daily)": {}}', "empty_series", 0, 0),
    ("BLANK", "", "malformed", 0, 0),
    ("HTML", "<html><body>502 Bad Gateway</body></html>", "malformed", 0, 0),
    ("TRUNC", GOOD[:60], "malformed", 0, 0),
    ("SINGLE", "{\"a\": 'x'}", "malformed", 0, 0),
    ("SINGLEKEY", "{\"a\": 1, 'b': 2}", "malformed", 0, 0),
    ("NESTED", "{\"a\": {\"b\": 'c'}}", "malformed", 0, 0),
    ("BREAK", '{"a": "x\ny"}', "malformed", 0, 0),
    ("TWO", '{"a": 1} {"b": 2}', "malformed", 0, 0),
    ("CLOSED", '{"a": 1}] {}', "malformed", 0, 0),
    ("CLOSED2", '{"a": 1}} {}', "malformed", 0, 0),
    ("TEXT", '{"Time Series (Daily)": "{\\"2026-01-06\\": {}}"}', "empty_series", 0, 0),
    ("TWICE", '{"Time Series (Daily)": {"2026-01-06": {}}, "Time Series (Daily)": null}', "empty_series", 0, 0),
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(i, s, d.date(2026, 1, 7), d.datetime(2026, 1, 7, 22), body) for i, (s, body, *_) in enumerate(CASES)]
    # A superseded earlier fetch of OK1 that must not be chosen.
    rows.append((100, "OK1", d.date(2026, 1, 7), d.datetime(2026, 1, 7, 21), '{"Error Message": "old"}'))
    return spark.createDataFrame(rows, "fetch_id bigint, symbol string, dt date, fetched_at timestamp, payload string")


def test_status_and_counts(responses):
    got = {r["symbol"]: (r["status"], r["n_bars"], r["n_bad_bars"]) for r in PL.payload_status(responses).collect()}
    assert got == {s: (st, n, bad) for s, _, st, n, bad in CASES}


def test_bad_bar_reasons(responses):
    got = sorted((r["date_key"], r["reason"]) for r in PL.bad_bars(PL.classify(PL.choose_responses(responses))).collect())
    assert got == [
        ("2026-01-02", "missing_field"),
        ("2026-01-03", "bad_number"),
        ("2026-01-04", "bad_number"),
        ("2026-02-30", "bad_date"),
    ]


def test_extracted_bars_keep_last_repeated_key_and_truncate_volume(responses):
    classified = PL.classify(PL.choose_responses(responses.where("symbol = 'OK1'")))
    bars = {r["date"]: r for r in PL.extract_bars(classified).collect()}
    assert set(bars) == {d.date(2026, 1, 5), d.date(2026, 1, 6)}
    assert bars[d.date(2026, 1, 5)]["close"] == 9.5
    assert bars[d.date(2026, 1, 5)]["volume"] == 1000
    assert bars[d.date(2026, 1, 6)]["volume"] == 12
    assert bars[d.date(2026, 1, 6)]["symbol"] == "OK1"


def test_nan_price_becomes_null(spark):
    body = '{"Time Series (Daily)": {"2026-01-05": {"1. open": "NaN", "2. high": "1", "3. low": "1", "4. close": "-inf", "5. volume": "5"}}}'
    raw = spark.createDataFrame(
        [(1, "X", d.date(2026, 1, 6), d.datetime(2026, 1, 6), body)],
        "fetch_id bigint, symbol string, dt date, fetched_at timestamp, payload string",
    )
    (bar,) = PL.extract_bars(PL.classify(raw)).collect()
    assert bar["open"] is None and bar["close"] is None and bar["high"] == 1.0


def test_encode_then_classify_round_trip(spark):
    bars = spark.createDataFrame(
        [("0412345", d.date(2026, 1, 5), 1.25, 2.0, 1.0, 1.5, 100), ("0412345", d.date(2026, 1, 6), 1.5, 2.5, 1.25, 2.0, 7)],
        "symbol string, date date, open double, high double, low double, close double, volume bigint",
    )
    docs = PL.encode_responses(bars, "2026-01-07")
    raw = docs.selectExpr("1L AS fetch_id", "symbol", "dt", "CAST(dt AS TIMESTAMP) AS fetched_at", "payload")
    back = PL.extract_bars(PL.classify(raw)).drop("dt")
    assert sorted(back.collect()) == sorted(bars.collect())
