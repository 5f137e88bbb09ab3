"""Scalar column expressions shared by the risk operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Divisions use ``try_divide`` so that a zero denominator yields
NULL instead of aborting the job under ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BIG_MOVE_THRESHOLD = 0.05
VOLUME_SPIKE_THRESHOLD = 3.0
VOLUME_BASELINE_BARS = 20
PERIODS_PER_YEAR = 252


def daily_return(close: Column, prev_close: Column) -> Column:
    """Simple return ``close / prev_close - 1`` in doubles.

    The form matters: ``(close - prev) / prev`` rounds differently and moves
    returns sitting exactly on the 5% threshold.  NULL when either price is
    NULL or the previous close is 0.
    """
    return F.try_divide(close, prev_close) - F.lit(1.0)


def volume_multiple(volume: Column, baseline: Column) -> Column:
    """Volume over its trailing baseline; NULL when the baseline is NULL or 0."""
    return F.try_divide(volume.cast("double"), baseline)


def flag_big_move(ret: Column, threshold: float = BIG_MOVE_THRESHOLD) -> Column:
    """1 when ``abs(ret)`` is strictly above ``threshold``, else 0 (NULL gives 0)."""
    return F.when(F.abs(ret) > F.lit(threshold), 1).otherwise(0).cast("int")


def flag_volume_spike(multiple: Column, threshold: float = VOLUME_SPIKE_THRESHOLD) -> Column:
    """1 when the volume multiple is strictly above ``threshold``, else 0."""
    return F.when(multiple > F.lit(threshold), 1).otherwise(0).cast("int")


def sharpe(mean: Column, stddev: Column) -> Column:
    """Mean over standard deviation; NULL when the deviation is NULL or 0."""
    return F.try_divide(mean, stddev)


def annualize(ratio: Column, periods: int = PERIODS_PER_YEAR) -> Column:
    """Scale a per-period ratio by ``sqrt(periods)``."""
    return ratio * F.lit(math.sqrt(periods))


def month_start(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")
