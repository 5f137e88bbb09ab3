"""Unadjusted splits among the bars, and bars restated so that returns are free of them.

A split changes the price by a simple ratio overnight while volume keeps its usual level.
Both operators take one bar per (symbol, date) and add to the window of the returns table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.expressions import (
    BIG_MOVE_THRESHOLD,
    VOLUME_SPIKE_THRESHOLD,
    daily_return,
    flag_big_move,
    flag_volume_spike,
    volume_multiple,
)
from tickwise.operators.returns import bar_features

RATIOS = (1 / 10, 1 / 5, 1 / 4, 1 / 3, 1 / 2, 2.0, 3.0, 4.0, 5.0, 10.0)
#: Largest return that may be left after a split is taken out.
TOLERANCE = 0.05


def with_splits(latest: DataFrame, ratios: tuple[float, ...] = RATIOS, tolerance: float = TOLERANCE) -> DataFrame:
    """Bar features with ``split`` (distance, ratio, rest), NULL where a bar doesn't look like one."""
    change = F.try_divide("close", "prev_close")
    rests = ((F.lit(float(r)), change / F.lit(float(r)) - 1) for r in ratios)
    best = F.array_min(F.array(*(F.struct(F.abs(rest).alias("distance"), ratio.alias("ratio"), rest.alias("rest")) for ratio, rest in rests)))
    features = bar_features(latest).withColumn("volume_multiple", volume_multiple(F.col("volume"), F.col("avg_volume_20")))
    jumped = flag_big_move(daily_return(F.col("close"), F.col("prev_close")), BIG_MOVE_THRESHOLD) == 1
    usual_volume = flag_volume_spike(F.col("volume_multiple"), VOLUME_SPIKE_THRESHOLD) == 0
    return features.withColumn("split", F.when(jumped & usual_volume & (best["distance"] <= tolerance), best))


def split_candidates(latest: DataFrame, ratios: tuple[float, ...] = RATIOS, tolerance: float = TOLERANCE) -> DataFrame:
    """Big moves at usual volume that a split by one of ``ratios`` explains up to ``tolerance``.

    ``adjusted_return`` is what is left of the move then. The ratio that leaves least wins, the
    smaller one on a tie.
    """
    return with_splits(latest, ratios, tolerance).where(F.col("split").isNotNull()).select(
        "symbol",
        F.col("date").alias("trade_date"),
        "prev_close",
        F.col("close").alias("close_price"),
        F.col("split.ratio").alias("split_ratio"),
        F.col("split.rest").alias("adjusted_return"),
        "volume_multiple",
    )


def split_free_returns(latest: DataFrame) -> DataFrame:
    """Daily returns in which a likely split counts only with what is left of the move without it."""
    bars = with_splits(latest).where(F.col("prev_close").isNotNull())
    change = F.when(F.col("split").isNotNull(), F.col("split.rest")).otherwise(daily_return(F.col("close"), F.col("prev_close")))
    return bars.select("symbol", F.col("date").alias("trade_date"), change.alias("daily_return"))


def split_adjusted_bars(latest: DataFrame, ratios: tuple[float, ...] = RATIOS, tolerance: float = TOLERANCE) -> DataFrame:
    """Every bar with prices times, and volume divided by, the product of the split ratios after it.

    The product runs from the newest bar back, so it's one pass over each symbol.
    """
    later = Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = with_splits(latest, ratios, tolerance)
    rows = rows.withColumn("factor", F.coalesce(F.product(F.col("split.ratio")).over(later), F.lit(1.0)))
    prices = ((F.col(c) * F.col("factor")).alias(c) for c in ("open", "high", "low", "close"))
    return rows.select("symbol", "date", *prices, (F.col("volume") / F.col("factor")).alias("volume"), "factor")
