"""Market-wide reports over the returns and anomaly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.returns import is_anomaly


def top_movers_daily(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest absolute returns of each trading day.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each task forwards at most ``k`` rows per day.
    Ties on the magnitude go to the smaller symbol in binary order.
    """
    kept = returns.where(F.col("daily_return").isNotNull())
    w = Window.partitionBy("trade_date").orderBy(F.abs("daily_return").desc(), F.col("symbol").asc())
    ranked = kept.select("trade_date", "symbol", "daily_return", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "trade_date", F.col("rank").cast("int").alias("rank"), "symbol", "daily_return"
    )


def daily_breadth(returns: DataFrame) -> DataFrame:
    """Per trading day: symbols up, down, flat, and without a usable return."""
    r = F.col("daily_return")
    return returns.groupBy("trade_date").agg(
        F.count_if(r > 0).alias("n_up"),
        F.count_if(r < 0).alias("n_down"),
        F.count_if(r == 0).alias("n_flat"),
        F.count_if(r.isNull()).alias("n_null"),
    )


def anomaly_summary_by_symbol(anomalies: DataFrame) -> DataFrame:
    """Per symbol: anomaly counts by kind and the period they span."""
    big = F.col("flag_big_move") == 1
    spike = F.col("flag_vol_spike") == 1
    return anomalies.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_anomalies"),
        F.count_if(big).alias("n_big_moves"),
        F.count_if(spike).alias("n_vol_spikes"),
        F.count_if(big & spike).alias("n_both"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
    )


def anomaly_counts_by_day(flagged: DataFrame) -> DataFrame:
    """Per trading day with anomalies: counts by kind and symbols with returns.

    ``flagged`` holds every return with its flags, as from :func:`returns.with_flags`.
    """
    per_day = flagged.groupBy("trade_date").agg(
        F.count_if(is_anomaly()).alias("n_anomalies"),
        F.count_if(F.col("flag_big_move") == 1).alias("n_big_moves"),
        F.count_if(F.col("flag_vol_spike") == 1).alias("n_vol_spikes"),
        F.count(F.lit(1)).alias("n_symbols_with_returns"),
    )
    return per_day.where(F.col("n_anomalies") > 0)


def anomalies_by_exchange(anomalies: DataFrame, instruments: DataFrame) -> DataFrame:
    """Anomaly rows and distinct symbols per listing venue.

    Anomalies are first counted per symbol, so the join to the instrument
    master carries one row per symbol.  Unmatched symbols and NULL venues form
    the NULL group.
    """
    per_symbol = anomalies.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    venues = instruments.select("symbol", "exchange")
    joined = per_symbol.join(venues, "symbol", "left")
    return joined.groupBy("exchange").agg(
        F.sum("n").cast("bigint").alias("n_anomalies"),
        F.count(F.lit(1)).cast("bigint").alias("n_symbols"),
    )


def anomaly_streaks(flagged: DataFrame) -> DataFrame:
    """Runs of consecutive anomalous bars per symbol: first and last trading day and length.

    ``flagged`` holds every return with its flags. Consecutive means adjacent rows of a symbol,
    so days without a bar do not break a run. Along a run, the bar number minus the anomaly's
    own rank is constant, which labels the run; both windows use one shuffle by symbol.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    numbered = flagged.withColumn("bar_no", F.row_number().over(w)).where(is_anomaly())
    labelled = numbered.withColumn("run", F.col("bar_no") - F.row_number().over(w))
    return labelled.groupBy("symbol", "run").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
    ).drop("run")
