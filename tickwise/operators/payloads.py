"""Operators over the raw response log: choice, classification, bars, defects.

The log may hold several fetches per (symbol, dt): retries and reruns, some
arriving days late.  The response of a (symbol, dt) is the fetch with the
greatest ``fetched_at``, then the greatest ``fetch_id``.  Classification and
bar counting are row-local expressions over that one response; only bar
extraction explodes a response into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import payload as P
from tickwise.schemas import BAR_COLUMNS


def choose_responses(raw: DataFrame) -> DataFrame:
    """The winning fetch of each (symbol, dt); later fetches replace earlier ones.

    ``row_number() = 1`` is planned with a partial ``WindowGroupLimit`` before
    the shuffle, so superseded fetches are mostly dropped map-side.
    """
    w = Window.partitionBy("symbol", "dt").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return raw.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def with_status(responses: DataFrame) -> DataFrame:
    """Adds ``top`` (the response's values by key), ``series`` (its bars' texts by date) and ``status``."""
    parsed = responses.withColumn("top", P.top_level(F.col("payload")))
    series = F.when(F.map_contains_key("top", P.SERIES_KEY), P.series_map(F.col("payload")))
    return parsed.withColumn("series", series).withColumn("status", P.status(F.col("top"), F.col("series")))


def classify(responses: DataFrame) -> DataFrame:
    """Adds ``top``, ``status``, ``entries`` (distinct date keys, last occurrence wins), ``defects`` and bar counts.

    Each payload is parsed a fixed number of times per row; repeated date keys
    are resolved by sorting the entries inside the row, never by a shuffle.

    ``n_bars`` counts distinct date keys and ``n_bad_bars`` the unusable ones;
    both are 0 unless the status is ok.
    """
    ordered = F.when(F.col("status") == P.OK, P.sorted_bar_entries(F.col("series")))
    with_entries = with_status(responses).withColumn("entries", P.with_bar_fields(P.first_per_key(ordered))).drop("series")
    checked = F.transform("entries", lambda e: F.struct(e["k"].alias("date_key"), P.bar_defect(e["k"], e["f"]).alias("reason")))
    with_defects = with_entries.withColumn("defects", F.filter(checked, lambda d: d["reason"].isNotNull()))
    sizes = {name: F.coalesce(F.array_size(column), F.lit(0)).cast("bigint") for name, column in (("n_bars", "entries"), ("n_bad_bars", "defects"))}
    return with_defects.withColumns(sizes)


def judged_responses(raw: DataFrame) -> DataFrame:
    """The chosen response of each (symbol, dt) with its status, bar count and bad-bar count."""
    return choose_responses(classify(raw).select("symbol", "dt", "fetch_id", "fetched_at", "status", "n_bars", "n_bad_bars"))


def payload_status(raw: DataFrame) -> DataFrame:
    """Status, bar count and bad-bar count of each (symbol, dt)'s chosen response."""
    return judged_responses(raw).drop("fetched_at")


def payload_status_counts(statuses: DataFrame) -> DataFrame:
    """Per snapshot day and status: symbols and summed bad bars."""
    return statuses.groupBy("dt", "status").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.sum("n_bad_bars").cast("bigint").alias("n_bad_bars"),
    )


def vendor_latency(raw: DataFrame) -> DataFrame:
    """Per snapshot day: how long after it began (in UTC) the chosen responses arrived, in seconds.

    A response is late when it came after the day. The texts aren't read.
    """
    chosen = choose_responses(raw.select("symbol", "dt", "fetch_id", "fetched_at"))
    began = F.unix_date("dt").cast("long") * 86_400_000_000
    delays = chosen.select("dt", ((F.unix_micros("fetched_at") - began) / 1e6).alias("delay"))
    return delays.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count_if(F.col("delay") >= 86_400).alias("n_late"),
        F.median("delay").alias("median_delay"),
        F.max("delay").alias("max_delay"),
    )


def _exploded_entries(classified: DataFrame) -> DataFrame:
    """One row per entry. Only ok responses have entries, so none of them is read again to test its status."""
    return classified.select("symbol", "dt", F.explode_outer("entries").alias("e")).where(F.col("e.k").isNotNull()).select(
        "symbol", "dt", F.col("e.k").alias("date_key"), F.col("e.f").alias("fields")
    )


def bad_bars(classified: DataFrame) -> DataFrame:
    """Every unusable bar of the chosen ok responses, with its reason; only the defects are shuffled."""
    found = choose_responses(classified.select("symbol", "dt", "fetch_id", "fetched_at", "defects"))
    return found.select("symbol", "dt", F.explode("defects").alias("d")).select("symbol", "dt", "d.date_key", "d.reason")


def extract_bars(classified: DataFrame) -> DataFrame:
    """Typed bars of ok responses: one row per distinct date key.

    Prices become doubles (nan and inf give NULL), the volume is truncated
    toward zero, and the symbol is the one the request asked for.  Callers
    decide what to do with responses holding bad bars before extracting.
    """
    rows = _exploded_entries(classified)
    fields = F.col("fields")
    return rows.select(
        "symbol",
        F.try_to_date(F.col("date_key"), "yyyy-MM-dd").alias("date"),
        *[P.price_value(fields.getItem(k)).alias(name) for name, k in P.PRICE_FIELDS.items()],
        P.volume_value(fields.getItem(P.FIELD_VOLUME)).alias("volume"),
        "dt",
    ).select(*BAR_COLUMNS)


def missing_raw_symbols(instruments: DataFrame, raw: DataFrame) -> DataFrame:
    """Tracked symbols with no raw response on a snapshot day of the log.

    The snapshot days form a calendar-sized list, collected once; each tracked
    symbol's seen days (at most one entry per day) are subtracted from it
    inside the row, so no pair table of days and symbols is ever built.
    """
    days = sorted(r["dt"] for r in raw.select("dt").distinct().collect())
    seen = raw.groupBy("symbol").agg(F.collect_set("dt").alias("seen"))
    tracked = instruments.where(F.col("tracked")).select("symbol").distinct()
    all_days = F.lit(days).cast("array<date>") if days else F.array().cast("array<date>")
    missing = F.array_except(all_days, F.coalesce(F.col("seen"), F.array().cast("array<date>")))
    return tracked.join(seen, "symbol", "left").select(F.explode(missing).alias("dt"), "symbol")


def symbol_freshness(instruments: DataFrame, raw: DataFrame, bars: DataFrame) -> DataFrame:
    """For every instrument: last fetch, last clean response, last snapshot, last bar."""
    fetched = raw.groupBy("symbol").agg(F.max("dt").alias("last_fetch_dt"))
    statuses = payload_status(raw)
    clean = (
        statuses.where((F.col("status") == P.OK) & (F.col("n_bad_bars") == 0))
        .groupBy("symbol")
        .agg(F.max("dt").alias("last_ok_dt"))
    )
    lake = bars.groupBy("symbol").agg(F.max("dt").alias("last_snapshot_dt"), F.max("date").alias("last_trade_date"))
    return (
        instruments.select("symbol", "tracked")
        .join(fetched, "symbol", "left")
        .join(clean, "symbol", "left")
        .join(lake, "symbol", "left")
        .select("symbol", "tracked", "last_fetch_dt", "last_ok_dt", "last_snapshot_dt", "last_trade_date")
    )


def encode_responses(bars: DataFrame, dt: str) -> DataFrame:
    """Encodes bars as vendor responses of snapshot day ``dt``: one JSON document per symbol.

    Each document holds ``"Meta Data"`` and ``"Time Series (Daily)"``, an
    object from ISO date keys, newest first, to bar objects with text fields.
    A document gathers one symbol's bars, so its size is bounded by the
    length of that symbol's history, as a vendor response is.
    """
    bar = F.struct(
        *[F.col(name).cast("string").alias(field) for name, field in P.PRICE_FIELDS.items()],
        F.col("volume").cast("string").alias(P.FIELD_VOLUME),
    )
    entry = F.struct(F.date_format("date", "yyyy-MM-dd").alias("key"), bar.alias("value"))
    grouped = bars.groupBy("symbol").agg(F.sort_array(F.collect_list(entry), asc=False).alias("entries"))
    meta = F.struct(
        F.lit("Daily open, high, low, close and volume").alias("1. Information"),
        F.col("symbol").alias("2. Symbol"),
        F.date_format(F.element_at("entries", 1)["key"].cast("date"), "yyyy-MM-dd").alias("3. Last Refreshed"),
    )
    document = F.struct(meta.alias("Meta Data"), F.map_from_entries("entries").alias(P.SERIES_KEY))
    return grouped.select("symbol", F.lit(dt).cast("date").alias("dt"), F.to_json(document).alias("payload"))
