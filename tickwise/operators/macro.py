"""Macroeconomic series: revisions, point-in-time views and as-of attachment.

The macro table is small and does not grow with the market, and as-of
resolution only needs one row per series and calendar day, so it is done on
a calendar-sized table and attached to bars with an equi-join on the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.expressions import PERIODS_PER_YEAR
from tickwise.operators.risk import sharpe_columns


def current_observations(macro: DataFrame) -> DataFrame:
    """Latest revised value per (series_id, obs_date); NULL current values dropped."""
    cur = macro.groupBy("series_id", "obs_date").agg(F.max_by("value", "vintage_date").alias("value"))
    return cur.where(F.col("value").isNotNull())


def point_in_time(macro: DataFrame, as_of: str) -> DataFrame:
    """Each series as known on ``as_of``: newest vintage published on or before it."""
    known = macro.where(F.col("vintage_date") <= F.lit(as_of).cast("date"))
    return known.groupBy("series_id", "obs_date").agg(
        F.max_by("value", "vintage_date").alias("value"),
        F.max("vintage_date").alias("vintage_date"),
    )


def asof_calendar(observations: DataFrame, until: str | None) -> DataFrame:
    """One row per (series, day) from each observation to the next.

    Each observation covers the days from its ``obs_date`` up to the day
    before the next one; the last covers up to ``until`` (a date string).
    The result is bounded by series count times calendar span.
    """
    w = Window.partitionBy("series_id").orderBy("obs_date")
    nxt = F.lead("obs_date").over(w)
    end = F.coalesce(F.date_sub(nxt, 1), F.greatest(F.col("obs_date"), F.lit(until).cast("date")))
    spans = observations.select("series_id", "obs_date", "value", end.alias("last_day"))
    spans = spans.where(F.col("last_day") >= F.col("obs_date"))
    return spans.select(
        "series_id",
        "obs_date",
        "value",
        F.explode(F.sequence(F.col("obs_date"), F.col("last_day"))).alias("day"),
    )


def latest_date(df: DataFrame, column: str) -> str | None:
    """Greatest value of a date column, as ISO text (one small aggregate)."""
    v = df.agg(F.max(column)).first()[0]
    return v.isoformat() if v is not None else None


def macro_asof(keys: DataFrame, macro: DataFrame, until: str | None, date_column: str = "date") -> DataFrame:
    """For each row of ``keys`` and each series, the latest current observation on or before its date.

    ``until`` is any day on or after the last date in ``keys`` (for instance
    the last date of the raw bar table); it bounds the as-of calendar.
    Returns ``keys``' columns plus series_id, obs_date and value; rows with no
    earlier observation of a series get no row for it.
    """
    cal = asof_calendar(current_observations(macro), until)
    return keys.join(cal, keys[date_column] == cal["day"]).drop("day")


def macro_asof_bars(latest: DataFrame, macro: DataFrame, until: str | None) -> DataFrame:
    """Every daily bar with each macro series' latest value known for a date on or before it."""
    keys = latest.select("symbol", F.col("date").alias("trade_date"))
    out = macro_asof(keys, macro, until, "trade_date")
    return out.select("symbol", "trade_date", "series_id", "obs_date", "value")


def excess_sharpe_ratio(
    returns: DataFrame,
    macro: DataFrame,
    until: str | None,
    series_id: str = "BILL_3M",
    periods: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Sharpe ratio of daily returns in excess of the as-of bill rate.

    The rate (percent per year) becomes a daily rate ``v / 100 / periods``;
    returns without a known rate are skipped.
    """
    priced = returns.where(F.col("daily_return").isNotNull()).select("symbol", "trade_date", "daily_return")
    bill = macro.where(F.col("series_id") == F.lit(series_id))
    with_rate = macro_asof(priced, bill, until, "trade_date")
    excess = F.col("daily_return") - F.col("value") / F.lit(100.0) / F.lit(float(periods))
    return with_rate.groupBy("symbol").agg(*sharpe_columns(excess, periods, prefix="excess"))
