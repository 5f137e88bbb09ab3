"""Daily returns and price/volume anomalies over one bar per symbol and day.

Both tables come from one feature frame: ``lag`` of the close and the mean
volume of up to 20 earlier bars, computed in a single ``Window`` node over
``partitionBy(symbol).orderBy(date)``.  The input to that window has at most
one row per symbol and calendar day (see :func:`latest_bars`), so the largest
window partition is bounded by the length of the calendar, not by the size of
the lake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.expressions import (
    BIG_MOVE_THRESHOLD,
    VOLUME_BASELINE_BARS,
    VOLUME_SPIKE_THRESHOLD,
    daily_return,
    flag_big_move,
    flag_volume_spike,
    volume_multiple,
)
from tickwise.operators.bars import latest_bars
from tickwise.schemas import ANOMALY_COLUMNS, RETURNS_COLUMNS


def bar_features(latest: DataFrame, baseline_bars: int = VOLUME_BASELINE_BARS) -> DataFrame:
    """Adds ``prev_close`` and ``avg_volume_20`` to one-bar-per-day input.

    ``prev_close`` is the close of the bar just before, NULL or not.  The
    volume baseline averages up to ``baseline_bars`` earlier bars, excluding
    the current one; the first and NULL-close bars still count.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    return latest.select(
        "*",
        F.lag("close").over(w).alias("prev_close"),
        F.avg("volume").over(w.rowsBetween(-baseline_bars, -1)).alias("avg_volume_20"),
    )


def returns_from_features(features: DataFrame, *others: str) -> DataFrame:
    """Rows with a previous close: return, volume and volume baseline per bar, and the ``others`` among its columns."""
    kept = features.where(F.col("prev_close").isNotNull())
    return kept.select(
        "symbol",
        F.col("date").alias("trade_date"),
        F.col("close").alias("close_price"),
        daily_return(F.col("close"), F.col("prev_close")).alias("daily_return"),
        "volume",
        "avg_volume_20",
        *others,
    )


def daily_returns_from_latest(latest: DataFrame) -> DataFrame:
    """Returns table from one-bar-per-day input."""
    return returns_from_features(bar_features(latest)).select(*RETURNS_COLUMNS)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Daily simple return per symbol and trading day, newest snapshot per bar.

    One row per bar whose previous bar exists and has a non-NULL close.
    """
    return daily_returns_from_latest(latest_bars(bars))


def with_flags(
    rows: DataFrame,
    move_threshold: float = BIG_MOVE_THRESHOLD,
    spike_threshold: float = VOLUME_SPIKE_THRESHOLD,
    others: Sequence[str] = (),
) -> DataFrame:
    """Adds the volume multiple and the flags of a big move and a volume spike to feature rows.

    ``rows`` hold ``daily_return``, ``volume`` and ``avg_volume_20``.
    Thresholds are strict and compare unrounded doubles.
    """
    return rows.select(
        "symbol",
        "trade_date",
        "close_price",
        "volume",
        "daily_return",
        volume_multiple(F.col("volume"), F.col("avg_volume_20")).alias("volume_multiple"),
        *others,
    ).select(
        "*",
        flag_big_move(F.col("daily_return"), move_threshold).alias("flag_big_move"),
        flag_volume_spike(F.col("volume_multiple"), spike_threshold).alias("flag_vol_spike"),
    )


def is_anomaly() -> Column:
    return (F.col("flag_big_move") == 1) | (F.col("flag_vol_spike") == 1)


def flag_anomalies(
    rows: DataFrame,
    move_threshold: float = BIG_MOVE_THRESHOLD,
    spike_threshold: float = VOLUME_SPIKE_THRESHOLD,
    others: Sequence[str] = (),
) -> DataFrame:
    """Keeps the feature rows with a big move or a volume spike, with their flags and the ``others`` among their columns."""
    return with_flags(rows, move_threshold, spike_threshold, others).where(is_anomaly()).select(*ANOMALY_COLUMNS, *others)


def anomalies_from_latest(
    latest: DataFrame,
    move_threshold: float = BIG_MOVE_THRESHOLD,
    spike_threshold: float = VOLUME_SPIKE_THRESHOLD,
    baseline_bars: int = VOLUME_BASELINE_BARS,
) -> DataFrame:
    """Anomaly table from one-bar-per-day input."""
    rows = returns_from_features(bar_features(latest, baseline_bars))
    return flag_anomalies(rows, move_threshold, spike_threshold)


def anomalies(
    bars: DataFrame,
    move_threshold: float = BIG_MOVE_THRESHOLD,
    spike_threshold: float = VOLUME_SPIKE_THRESHOLD,
    baseline_bars: int = VOLUME_BASELINE_BARS,
) -> DataFrame:
    """Bars with an absolute return above 5% or volume above 3x its 20-bar baseline."""
    return anomalies_from_latest(latest_bars(bars), move_threshold, spike_threshold, baseline_bars)


def in_date_range(rows: DataFrame, start: str, end: str, column: str = "trade_date") -> DataFrame:
    """Rows whose ``column`` lies in [start, end].

    Apply it to a returns or anomaly table computed over the full history: the
    filter sits above the window, so the first days in range still see the
    bars before ``start``.
    """
    return rows.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def latest_returns(returns: DataFrame, symbol: str, k: int = 10) -> DataFrame:
    """One symbol's ``k`` most recent returns, newest first.

    The symbol filter is pushed below the window to the scan.
    """
    return returns.where(F.col("symbol") == F.lit(symbol)).orderBy(F.col("trade_date").desc()).limit(k)
