"""Portfolio views: weighted daily returns, Sharpe, value at risk, correlations.

Holding lines match returns by exactly equal symbol.  Lines are first reduced
to one row per (portfolio, symbol) carrying the summed weight and line count,
which keeps the join to the returns table at one row per matching symbol.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.risk import sharpe_columns


def portfolio_daily_returns(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Weighted sum of holdings' daily returns per portfolio and trading day.

    Weights are used as given (negatives allowed, no renormalisation); a
    symbol on two lines counts once per line.
    """
    lines = (
        holdings.where(F.col("weight").isNotNull())
        .groupBy("portfolio_id", "symbol")
        .agg(F.sum("weight").alias("weight_sum"), F.count(F.lit(1)).alias("n_lines"))
    )
    priced = returns.where(F.col("daily_return").isNotNull()).select("symbol", "trade_date", "daily_return")
    joined = lines.join(priced, "symbol")
    return joined.groupBy("portfolio_id", "trade_date").agg(
        F.sum(F.col("weight_sum") * F.col("daily_return")).alias("portfolio_return"),
        F.sum("n_lines").cast("bigint").alias("n_priced"),
    )


def portfolio_sharpe(portfolio_returns: DataFrame) -> DataFrame:
    """Daily and annualized Sharpe ratio of each portfolio's daily returns."""
    cols = sharpe_columns(F.col("portfolio_return"))
    agg = portfolio_returns.groupBy("portfolio_id").agg(*cols)
    return agg.withColumnRenamed("n_returns", "n_days")


def portfolio_value_at_risk(portfolio_returns: DataFrame, tail: float = 0.05) -> DataFrame:
    """Historical one-day value at risk and expected shortfall per portfolio.

    With the n returns sorted ascending and ``k = max(1, ceil(tail n))``,
    VaR is minus the k-th return and the shortfall minus the mean of the first
    k.  A portfolio has at most one return per trading day, so each window
    partition is calendar-sized.
    """
    w_all = Window.partitionBy("portfolio_id")
    w_ord = Window.partitionBy("portfolio_id").orderBy(F.col("portfolio_return").asc())
    ranked = portfolio_returns.select(
        "portfolio_id",
        "portfolio_return",
        F.count(F.lit(1)).over(w_all).alias("n"),
        F.row_number().over(w_ord).alias("pos"),
    ).withColumn("k", F.greatest(F.lit(1), F.ceil(F.lit(tail) * F.col("n")).cast("bigint")))
    in_tail = ranked.where(F.col("pos") <= F.col("k"))
    return in_tail.groupBy("portfolio_id").agg(
        F.first("n").cast("bigint").alias("n_days"),
        (-F.max("portfolio_return")).alias("var_95"),
        (-F.avg("portfolio_return")).alias("expected_shortfall_95"),
    )


def _correlations(key: tuple, members: pa.Table) -> pa.Table:
    """Correlations of the pairs that two blocks of a portfolio's symbols make, over the dates common to both."""
    portfolio, left, right = (k.as_py() for k in key)
    members = members.sort_by("symbol")
    symbols, block = np.array(members["symbol"].to_pylist(), object), members["block"].to_numpy()
    dates, values = ([np.asarray(row.values) for row in members[c]] for c in ("dates", "returns"))
    days = np.unique(np.concatenate(dates))
    returns, present = np.zeros((len(symbols), len(days))), np.zeros((len(symbols), len(days)), bool)
    for i, (at, row) in enumerate(zip(dates, values)):
        returns[i, np.searchsorted(days, at)], present[i, np.searchsorted(days, at)] = row, True

    found = {name: [] for name in ("symbol_a", "symbol_b", "n_common", "correlation", "unknown")}
    for i in range(len(symbols) - 1 if len(days) else 0):
        others = i + 1 + np.flatnonzero((block[i + 1 :] != block[i]) | (left == right))
        common = present[i] & present[others]
        n, first = common.sum(1), common.argmax(1)
        # Taken from the first common return, so that a constant series has a variance of exactly 0.
        a, b = (np.where(common, x - start[:, None], 0.0) for x, start in ((returns[i], returns[i, first]), (returns[others], returns[others, first])))
        a, b = (np.where(common, x - (x.sum(1) / np.maximum(n, 1))[:, None], 0.0) for x in (a, b))
        spread = np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1))
        unknown = (n < 2) | (spread == 0)
        row = (np.repeat(symbols[i], len(others)), symbols[others], n, (a * b).sum(1) / np.where(unknown, 1.0, spread), unknown)
        for column, part in zip(found.values(), row):
            column.append(part)
    if not len(days):
        i, j = np.triu_indices(len(symbols), 1)
        i, j = (x[(block[i] != block[j]) | (left == right)] for x in (i, j))
        found = {"symbol_a": [symbols[i]], "symbol_b": [symbols[j]], "n_common": [np.zeros(len(i), int)], "correlation": [np.zeros(len(i))], "unknown": [np.ones(len(i), bool)]}
    joined = {name: np.concatenate(parts) if parts else np.empty(0) for name, parts in found.items()}
    return pa.table({
        "portfolio_id": pa.array([portfolio] * len(joined["n_common"]), pa.int64()),
        "symbol_a": pa.array(joined["symbol_a"].tolist(), pa.string()),
        "symbol_b": pa.array(joined["symbol_b"].tolist(), pa.string()),
        "n_common": pa.array(joined["n_common"].astype("i8")),
        "correlation": pa.array(joined["correlation"].astype("f8"), mask=joined["unknown"].astype(bool)),
    })


def portfolio_pair_correlations(holdings: DataFrame, returns: DataFrame, block_symbols: int = 256) -> DataFrame:
    """Pearson correlation of daily returns for every pair of holdings in a portfolio.

    A symbol's returns travel as one row, so what is shuffled grows with the holdings and not with
    pairs times dates. The symbols of a large portfolio are split into blocks of about
    ``block_symbols``, and each two blocks are compared in a task. Zero variance or fewer than two
    common dates give NULL.
    """
    priced = F.when(F.col("daily_return").isNotNull(), F.struct(F.unix_date("trade_date").alias("date"), "daily_return"))
    series = returns.groupBy("symbol").agg(F.collect_list(priced).alias("r")).select("symbol", F.col("r.date").alias("dates"), F.col("r.daily_return").alias("returns"))
    held = holdings.select("portfolio_id", "symbol").distinct()
    n_blocks = held.groupBy("portfolio_id").agg(F.ceil(F.count(F.lit(1)) / block_symbols).cast("int").alias("n_blocks"))
    placed = held.join(n_blocks, "portfolio_id").withColumn("block", F.pmod(F.xxhash64("symbol"), "n_blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    pairs = met.select("portfolio_id", "symbol", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    schema = "portfolio_id long, symbol_a string, symbol_b string, n_common long, correlation double"
    return pairs.join(series, "symbol").groupBy("portfolio_id", "left", "right").applyInArrow(_correlations, schema)
