"""Fetching daily price responses from the vendor as a distributed job over a symbols table.

Each task takes a slice of the symbols and requests one document per symbol;
the number of partitions caps how many requests run at once, which is how
the job stays inside the vendor's rate limit.  The HTTP call is a
*transport*: a function ``symbol -> (http_status, body_text)``.  The default
one calls the vendor's daily time-series endpoint; tests and offline replays
pass their own.  The API key travels inside the transport's closure, never
in a column, a plan or an error message.

Fetching is a side effect: persist (or write) the result before running more
than one action on it, or every action calls the vendor again.
"""

from __future__ import annotations

import datetime as dt_
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import RAW_PAYLOAD_SCHEMA

Transport = Callable[[str], tuple[int, str]]

# The vendor's endpoint and request parameters for compact daily history.
VENDOR_URL = "https://www.alphavantage.co/query"
DAILY_FUNCTION = "TIME_SERIES_DAILY"
OUTPUT_SIZE = "compact"
# Client behaviour: request timeout, back-off before the one retry on HTTP 429, pause after success.
TIMEOUT_SECONDS = 30
RATE_LIMIT_BACKOFF_SECONDS = 10
PAUSE_AFTER_SUCCESS_SECONDS = 1


class FetchError(RuntimeError):
    """The vendor answered with an error status."""


def http_transport(api_key: str, timeout: float = TIMEOUT_SECONDS) -> Transport:
    """A transport calling the vendor's daily endpoint for one symbol."""

    def fetch(symbol: str) -> tuple[int, str]:
        query = urllib.parse.urlencode(
            {"function": DAILY_FUNCTION, "symbol": symbol, "outputsize": OUTPUT_SIZE, "apikey": api_key}
        )
        try:
            with urllib.request.urlopen(f"{VENDOR_URL}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, ""

    return fetch


def fetch_with_retry(
    transport: Transport,
    symbol: str,
    backoff: float = RATE_LIMIT_BACKOFF_SECONDS,
    pause: float = PAUSE_AFTER_SUCCESS_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> str:
    """One symbol's body: one retry after ``backoff`` on HTTP 429, a pause after success."""
    status, body = transport(symbol)
    if status == 429:
        sleep(backoff)
        status, body = transport(symbol)
    if status >= 400:
        raise FetchError(f"vendor answered {status} for {symbol}")
    sleep(pause)
    return body


def fetch_payloads(
    symbols: DataFrame,
    dt: str,
    transport: Transport,
    concurrency: int = 4,
    pause: float = PAUSE_AFTER_SUCCESS_SECONDS,
    backoff: float = RATE_LIMIT_BACKOFF_SECONDS,
) -> DataFrame:
    """Raw responses for snapshot day ``dt``: one fetch per distinct symbol, at most ``concurrency`` at a time.

    The result has the raw log's schema; ``fetch_id`` is a hash of the symbol
    and the arrival time, computed in the JVM.
    """
    day = dt_.date.fromisoformat(dt)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for symbol in batch["symbol"]:
                body = fetch_with_retry(transport, symbol, backoff=backoff, pause=pause)
                arrived = pd.Timestamp.now(tz="UTC").tz_localize(None)
                rows.append((symbol, day, arrived, body))
            yield pd.DataFrame(rows, columns=["symbol", "dt", "fetched_at", "payload"])

    distinct = symbols.select("symbol").distinct().repartition(concurrency)
    fetched = distinct.mapInPandas(run, "symbol string, dt date, fetched_at timestamp, payload string")
    fetch_id = F.pmod(F.xxhash64("symbol", "fetched_at"), F.lit(1 << 62)).alias("fetch_id")
    return fetched.select(fetch_id, *[F.col(f.name) for f in RAW_PAYLOAD_SCHEMA.fields[1:]])
