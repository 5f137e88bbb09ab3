"""Operators over the curated bar lake (many overlapping snapshots).

The lake holds one copy of a symbol's recent history per snapshot day, so one
(symbol, date) appears under many ``dt`` and a hot instrument can hold a large
share of all rows.  Reductions here are hash aggregations keyed on
(symbol, date) or finer: partial aggregation collapses copies before the
shuffle and the compound key spreads a hot symbol over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schemas import BAR_COLUMNS

_VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def latest_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the values stated by the newest snapshot.

    Rows equal in (symbol, date, dt) are copies, so ``max_by`` per column is
    consistent.  Each ``max_by`` keeps a fixed-width buffer, which keeps the
    plan a partial/final ``HashAggregate`` with no sort.
    """
    return bars.groupBy("symbol", "date").agg(
        *[F.max_by(c, "dt").alias(c) for c in _VALUE_COLUMNS],
        F.max("dt").alias("dt"),
    ).select(*BAR_COLUMNS)


def snapshot_restatements(bars: DataFrame) -> DataFrame:
    """Trading days whose bar differs between snapshots.

    A version is the tuple (open, high, low, close, volume) with NULL equal to
    NULL.  First the copies under one (symbol, date, dt) collapse (partial
    aggregation), then each (symbol, date) counts its snapshots and versions.
    """
    per_snapshot = bars.groupBy("symbol", "date", "dt").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in _VALUE_COLUMNS]
    )
    version = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    grouped = per_snapshot.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_distinct(version).alias("n_versions"),
        F.min_by("close", "dt").alias("first_close"),
        F.max_by("close", "dt").alias("last_close"),
    )
    return grouped.where(F.col("n_versions") >= 2).select(
        "symbol",
        F.col("date").alias("trade_date"),
        "n_snapshots",
        "n_versions",
        "first_close",
        "last_close",
    )


def latest_bars_with_restatements(bars: DataFrame) -> DataFrame:
    """The latest bars, with ``restated`` where :func:`snapshot_restatements` has a row, in one aggregation.

    Snapshots differ in a value if its least and greatest do, or if only some of them lack it.
    """
    lacking = sum((F.col(c).isNull().cast("int") * 2**i for i, c in enumerate(_VALUE_COLUMNS)), F.lit(0))
    differs = F.min(lacking) != F.max(lacking)
    for c in _VALUE_COLUMNS:
        differs = differs | F.coalesce(F.min(c) != F.max(c), F.lit(False))
    latest = [F.max_by(c, "dt").alias(c) for c in _VALUE_COLUMNS]
    return bars.groupBy("symbol", "date").agg(*latest, F.max("dt").alias("dt"), differs.alias("restated"))


def bar_versions(bars: DataFrame) -> DataFrame:
    """One row per stated version of a bar, with the snapshot days from and until which it held.

    Neighbouring snapshots with the same values (NULL equal to NULL) are one version; values
    that return later begin a new one. The bars known on a day are the versions with
    ``valid_from`` up to it and ``valid_to`` after it or NULL.
    """
    version = F.struct(*_VALUE_COLUMNS)
    stated = bars.groupBy("symbol", "date", "dt").agg(*[F.first(c).alias(c) for c in _VALUE_COLUMNS])
    w = Window.partitionBy("symbol", "date").orderBy("dt")
    marked = stated.withColumn("changed", (~version.eqNullSafe(F.lag(version).over(w))).cast("int"))
    numbered = marked.withColumn("version", F.sum("changed").over(w))
    versions = numbered.groupBy("symbol", "date", "version").agg(
        *[F.first(c).alias(c) for c in _VALUE_COLUMNS],
        F.min("dt").alias("valid_from"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    until = F.lead("valid_from").over(Window.partitionBy("symbol", "date").orderBy("valid_from"))
    return versions.select("symbol", "date", *_VALUE_COLUMNS, "valid_from", until.alias("valid_to"), "n_snapshots")


def bar_quality_counts(bars: DataFrame) -> DataFrame:
    """Per snapshot day: rows, symbols, repeated rows, NULL/zero closes, zero volumes.

    Aggregates in three levels, (dt, symbol, date) then (dt, symbol) then dt,
    each with partial aggregation, so a very large snapshot day never lands
    whole in one task.
    """
    per_key = bars.groupBy("dt", "symbol", "date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(F.col("close") == 0).alias("zero_close"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
    )
    per_symbol = per_key.groupBy("dt", "symbol").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("null_close").alias("null_close"),
        F.sum("zero_close").alias("zero_close"),
        F.sum("zero_volume").alias("zero_volume"),
    )
    per_day = per_symbol.groupBy("dt").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_symbols"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("n_repeated"),
        F.sum("null_close").alias("n_null_close"),
        F.sum("zero_close").alias("n_zero_close"),
        F.sum("zero_volume").alias("n_zero_volume"),
    )
    return per_day.select(
        "dt",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in ["n_rows", "n_symbols", "n_repeated", "n_null_close", "n_zero_close", "n_zero_volume"]
        ],
    )


def trading_gaps(latest: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Breaks longer than ``min_gap_days`` calendar days between consecutive bars.

    Takes one bar per (symbol, date), as from :func:`latest_bars`.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    with_next = latest.select("symbol", "date").withColumn("next_date", F.lead("date").over(w))
    gaps = with_next.where(F.col("next_date").isNotNull()).select(
        "symbol",
        F.col("date").alias("gap_start"),
        F.col("next_date").alias("gap_end"),
        F.datediff("next_date", "date").alias("gap_days"),
    )
    return gaps.where(F.col("gap_days") > F.lit(min_gap_days)).withColumn(
        "gap_days", F.col("gap_days").cast("int")
    )


def preview_bars(bars: DataFrame, dt: str, n: int = 5) -> DataFrame:
    """The first ``n`` bars of snapshot day ``dt`` by symbol then date.

    Top-k: the filter reaches the scan and ``TakeOrderedAndProject`` keeps
    ``n`` rows per task, so nothing large is sorted.
    """
    return (
        bars.where(F.col("dt") == F.lit(dt).cast("date"))
        .orderBy(F.col("symbol").asc(), F.col("date").asc())
        .limit(n)
        .select(*BAR_COLUMNS)
    )
