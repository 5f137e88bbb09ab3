"""Context of anomalies, and the requests that fill holes in the bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators import returns, splits
from tickwise.operators.bars import latest_bars_with_restatements

#: Trading days that a compact request brings.
COMPACT_DAYS = 100


def anomaly_investigation(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every anomaly with what tells a market event from a split, a defect, a gap or a move of the whole market.

    ``market_return`` is the median return of all symbols on the day, ``gap_days`` the calendar days since the
    symbol's last bar, and ``next_return`` the return of its next one. ``restated`` tells whether the vendor
    changed this bar or the one before. ``split_ratio`` is given where a split explains the move. All but the
    market's return comes from one pass over each symbol's bars, so that they are shuffled once.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    around = F.struct(
        F.datediff("date", F.lag("date").over(by_date)).alias("gap_days"),
        F.greatest("restated", F.lag("restated").over(by_date)).alias("restated"),
        returns.daily_return(F.lead("close").over(by_date), F.col("close")).alias("next_return"),
        F.col("split.ratio").alias("split_ratio"),
    )
    features = splits.with_splits(latest_bars_with_restatements(bars)).withColumn("around", around)
    found = returns.flag_anomalies(returns.returns_from_features(features, "around"), others=["around"]).select("*", "around.*")
    daily = returns.daily_returns(bars)
    market = daily.groupBy("trade_date").agg(F.median("daily_return").alias("market_return"))
    joined = found.join(market, "trade_date", "left")
    named = joined.join(instruments.select("symbol", "name"), "symbol", "left")
    return named.select(
        "symbol", "trade_date", "name", "daily_return", "flag_big_move", "flag_vol_spike", "market_return", "gap_days", "restated", "split_ratio", "next_return"
    )


def refetch_plan(instruments: DataFrame, known: DataFrame) -> DataFrame:
    """Tracked symbols without a bar on a market day of their listing, and the smallest request that brings them all.

    ``known`` holds the (symbol, date) of all bars. Market days are the dates on which any symbol has one. They
    form a list as long as the calendar, which is compared with each symbol's own dates inside its row.
    """
    days = sorted(r["date"] for r in known.select("date").distinct().collect())
    market = F.lit(days).cast("array<date>") if days else F.array().cast("array<date>")
    own = known.groupBy("symbol").agg(F.collect_set("date").alias("dates"))
    listed = instruments.where("tracked").select("symbol", "listed_on", "delisted_on").join(own, "symbol", "left")
    began, ended = F.coalesce("listed_on", F.lit("0001-01-01").cast("date")), F.coalesce("delisted_on", F.lit("9999-12-31").cast("date"))
    expected = listed.select("symbol", "dates", F.filter(market, lambda day: (day >= began) & (day < ended)).alias("expected"))
    missing = F.array_except("expected", F.coalesce("dates", F.array().cast("array<date>")))
    holes = expected.withColumn("missing", missing).where(F.size("missing") > 0)
    recent = F.element_at("expected", -F.least(F.size("expected"), F.lit(COMPACT_DAYS)))
    return holes.select(
        "symbol",
        F.size("missing").cast("long").alias("n_missing"),
        F.array_min("missing").alias("first_missing"),
        F.array_max("missing").alias("last_missing"),
        F.when(F.array_min("missing") >= recent, "compact").otherwise("full").alias("outputsize"),
    )
