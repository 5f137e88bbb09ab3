"""Landing, curation, registration and the daily refresh, on made-up responses.

Every response below is invented for the tests.
"""

from __future__ import annotations

import datetime as d
import os
import uuid

import pytest
from pyspark.sql import functions as F
from tickwise.operators import payloads as PL
from tickwise.plans import jobs
from tickwise.sources import lake

SCHEMA = "fetch_id bigint, symbol string, dt date, fetched_at timestamp, payload string"
DT = "2026-01-07"


def _series(closes: dict[str, float], volume: int = 100) -> str:
    bars = ", ".join(
        f'"{k}": {{"1. open": "{c}", "2. high": "{c}", "3. low": "{c}", "4. close": "{c}", "5. volume": "{volume}"}}'
        for k, c in closes.items()
    )
    return '{"Meta Data": {}, "Time Series (Daily)": {' + bars + "}}"


GOOD_A = _series({"2026-01-06": 11.0, "2026-01-05": 10.0})
GOOD_B = _series({"2026-01-06": 20.0, "2026-01-05": 20.0})


def _raw(spark, rows):
    return spark.createDataFrame(
        [(i, s, d.date.fromisoformat(dt), d.datetime.fromisoformat(dt) + d.timedelta(hours=i), p) for i, (s, dt, p) in enumerate(rows)],
        SCHEMA,
    )


def _symbols(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "symbol string")


@pytest.fixture
def lake_root(scratch):
    path = os.path.join(scratch, f"lake-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_response_choice_prefers_latest_fetch_then_id(spark):
    t = d.datetime(2026, 1, 7, 12)
    raw = spark.createDataFrame(
        [(1, "A", d.date(2026, 1, 7), t, "x"), (2, "A", d.date(2026, 1, 7), t, "y"), (3, "A", d.date(2026, 1, 7), t - d.timedelta(1), "z")],
        SCHEMA,
    )
    assert PL.choose_responses(raw).select("fetch_id").collect()[0][0] == 2


def _data_folder(spark, scratch, closes):
    """A data folder with made-up bars of one symbol, one holding of it and one of an unknown symbol."""
    folder = os.path.join(scratch, f"data-{uuid.uuid4().hex[:8]}")
    _restate(spark, folder, closes)
    holdings = [(1, 1, "P", "A", 1.0), (2, 1, "P", "gone", 1.0)]
    spark.createDataFrame(holdings, "holding_id long, portfolio_id long, portfolio_name string, symbol string, weight double").write.parquet(f"{folder}/portfolio_holdings.parquet")
    listed = spark.createDataFrame([("A", True)], "symbol string, tracked boolean")
    missing = {c: F.lit(None).cast(t) for c, t in (("name", "string"), ("exchange", "string"), ("currency", "string"), ("asset_type", "string"), ("listed_on", "date"), ("delisted_on", "date"))}
    listed.withColumns(missing).write.parquet(f"{folder}/instruments.parquet")
    return folder


def _restate(spark, folder, closes):
    bars = [("A", d.date(2026, 1, k + 1), c, c, c, c, 10, d.date(2026, 2, 1)) for k, c in enumerate(closes)]
    schema = "symbol string, date date, open double, high double, low double, close double, volume bigint, dt date"
    spark.createDataFrame(bars, schema).write.mode("overwrite").parquet(f"{folder}/price_bars.parquet")


def test_a_second_run_replaces_the_stored_table(spark, scratch):
    folder = _data_folder(spark, scratch, [10.0, 20.0, 30.0])
    location = jobs.table_location(spark, folder, "fct_anomalies")
    assert jobs.fct_anomalies(spark, folder).count() == spark.read.parquet(location).count() == 2
    _restate(spark, folder, [10.0, 20.0])
    spark.catalog.refreshByPath(folder)
    jobs.fct_anomalies(spark, folder)
    assert [r["trade_date"].day for r in spark.read.parquet(location).collect()] == [2]


def test_lines_for_review_are_found_by_name(spark, scratch):
    folder = _data_folder(spark, scratch, [10.0, 20.0])
    jobs.repair_holdings(spark, folder)
    review = spark.read.parquet(jobs.table_location(spark, folder, "holdings_for_review"))
    assert [r["holding_id"] for r in review.collect()] == [2]
