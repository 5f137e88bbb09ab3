"""Maintained tables and streams end equal to the full batch rebuilds."""

from __future__ import annotations

import datetime as d
import os
import random
import uuid

from tests.frames import difference
from tickwise.plans import analytics, jobs
from tickwise.streaming import runs


def _same(a, b):
    assert difference(a.toPandas(), b.toPandas()) is None


BARS = "symbol string, date date, open double, high double, low double, close double, volume bigint, dt date"


def _bars(spark, closes, dt):
    """Made-up bars of one snapshot day from (symbol, day of January, close)."""
    day = d.date(2026, 2, dt)
    return spark.createDataFrame([(s, d.date(2026, 1, i), c, c, c, c, 10, day) for s, i, c in closes], BARS)


def test_maintained_tables_equal_full_rebuilds(spark, sf001):
    _same(jobs.merge_latest_bars(spark, sf001), analytics.latest_bars(spark, sf001))
    _same(jobs.incremental_fact_refresh(spark, sf001), analytics.daily_returns(spark, sf001))


def test_streams_equal_batch_results(spark, sf001):
    _same(runs.stream_latest_bars(spark, sf001), analytics.latest_bars(spark, sf001))
    _same(runs.stream_fct_anomalies(spark, sf001), analytics.anomalies(spark, sf001))
    _same(runs.stream_payload_status_counts(spark, sf001), analytics.payload_status_counts(spark, sf001))
    _same(runs.stream_curate_raw(spark, sf001), jobs.curate_backfill(spark, sf001))
