"""Losses over several days, simulated from each portfolio's own past days."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Simulated periods for each portfolio. The share of them beyond the value at risk is within 0.1 % of its true chance.
N_PATHS = 100_000


def simulated_loss(portfolio_returns: DataFrame, horizon: int = 10, level: float = 0.99, n_paths: int = N_PATHS) -> DataFrame:
    """``n_days`` and ``loss_var`` of each portfolio: the loss over ``horizon`` days not exceeded with chance ``level``.

    Days are drawn with replacement from the portfolio's past ones, each as likely as any other,
    and their returns compound. A portfolio has one return a trading day, so its list is as long as the
    calendar at most. The same draws serve all portfolios, and returns are taken in order of size,
    rounded to 12 digits. So the result depends neither on the order of rows nor on the partitions.
    """

    @F.pandas_udf("double")
    def loss(series: pd.Series) -> pd.Series:
        draws = np.random.default_rng(0).random((horizon, n_paths))

        def one(returns: np.ndarray) -> float:
            growth = np.ones(n_paths)
            for day in draws:
                growth *= 1 + returns[(day * len(returns)).astype(np.int64)]
            rank = min(n_paths, max(1, math.ceil(round(level * n_paths, 6)))) - 1
            return float(np.partition(1 - growth, rank)[rank])

        return series.map(one).astype("float64")

    known = portfolio_returns.where(F.col("portfolio_return").isNotNull())
    past = known.groupBy("portfolio_id").agg(F.sort_array(F.collect_list(F.round("portfolio_return", 12))).alias("past"))
    return past.select("portfolio_id", F.size("past").cast("long").alias("n_days"), loss("past").alias("loss_var"))
