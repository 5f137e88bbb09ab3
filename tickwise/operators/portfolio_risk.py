"""Where a portfolio's risk sits, whether its value at risk held, and holdings that name no instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.expressions import annualize
from tickwise.operators import portfolio, risk

#: Share of the returns, in percent, that the value at risk leaves out.
TAIL_PERCENT = 5


def risk_contributions(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of each portfolio's return variance that each of its symbols contributes.

    A symbol adds its weighted return to the portfolio's on days when it has one, and 0 on
    others. As deviations from a mean sum to 0, its covariance with the portfolio only needs
    the days on which it adds something.
    """
    weights = holdings.where(F.col("weight").isNotNull()).groupBy("portfolio_id", "symbol").agg(F.sum("weight").alias("weight"))
    priced = returns.where(F.col("daily_return").isNotNull()).select("symbol", "trade_date", "daily_return")
    added = weights.join(priced, "symbol").select("portfolio_id", "symbol", "trade_date", (F.col("weight") * F.col("daily_return")).alias("added"))

    days = added.groupBy("portfolio_id", "trade_date").agg(F.sum("added").alias("total"))
    spread = days.groupBy("portfolio_id").agg(
        F.avg("total").alias("mean"), F.var_pop("total").alias("variance"), F.count(F.lit(1)).alias("n_days"), (F.min("total") < F.max("total")).alias("varies")
    )
    together = added.join(days, ["portfolio_id", "trade_date"]).join(spread, "portfolio_id")
    shares = together.groupBy("portfolio_id", "symbol").agg(
        F.count(F.lit(1)).alias("n_priced_days"),
        F.sum(F.col("added") * (F.col("total") - F.col("mean"))).alias("common"),
        F.first("variance").alias("variance"),
        F.first("n_days").alias("n_days"),
        F.first("varies").alias("varies"),
    )
    share = F.when(F.col("varies"), F.try_divide(F.col("common"), F.col("variance") * F.col("n_days")))
    return shares.select("portfolio_id", "symbol", "n_priced_days", share.alias("risk_share"))


def value_at_risk_forecasts(portfolio_returns: DataFrame, window: int = 252) -> DataFrame:
    """Each day's 95 % value at risk from the ``window`` returns before it; NULL until there are as many."""
    days = Window.partitionBy("portfolio_id").orderBy("trade_date")
    rank = max(1, -(-TAIL_PERCENT * window // 100))
    before = F.sort_array(F.collect_list("portfolio_return").over(days.rowsBetween(-window, -1)))
    forecast = F.when(F.row_number().over(days) > window, -F.get(before, F.lit(rank - 1)))
    return portfolio_returns.select("portfolio_id", "trade_date", "portfolio_return", forecast.alias("forecast"))


def is_exception() -> F.Column:
    """Whether a day lost more than its forecast."""
    return F.coalesce(F.col("portfolio_return") < -F.col("forecast"), F.lit(False))


def backtest(forecasts: DataFrame) -> DataFrame:
    """Per portfolio: days with a forecast, days that broke it, their share and the last of them."""
    counted = forecasts.groupBy("portfolio_id").agg(
        F.count("forecast").alias("n_tested"),
        F.count_if(is_exception()).alias("n_exceptions"),
        F.max(F.when(is_exception(), F.col("trade_date"))).alias("last_exception"),
    )
    rate = F.try_divide("n_exceptions", "n_tested")
    return counted.select("portfolio_id", "n_tested", "n_exceptions", rate.alias("exception_rate"), "last_exception")


def risk_report(repaired: DataFrame, portfolio_returns: DataFrame) -> DataFrame:
    """One row of risk measures for each portfolio of the ``repaired`` holdings; only counts where it has no return."""
    lines = repaired.groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("resolved_symbol").isNull()).alias("n_unresolved"))
    ratio = portfolio.portfolio_sharpe(portfolio_returns).select("portfolio_id", "n_days", annualize(F.col("stddev_return")).alias("volatility_annualized"), "sharpe_annualized")
    tail = portfolio.portfolio_value_at_risk(portfolio_returns).drop("n_days")
    series = portfolio_returns.select(F.col("portfolio_id").alias("symbol"), "trade_date", F.col("portfolio_return").alias("daily_return"))
    fall = risk.max_drawdown(risk.cumulative_returns(series)).select(F.col("symbol").alias("portfolio_id"), "max_drawdown")
    joined = lines.join(ratio, "portfolio_id", "left").join(tail, "portfolio_id", "left").join(fall, "portfolio_id", "left")
    return joined.select(
        "portfolio_id", "n_lines", "n_unresolved", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        "volatility_annualized", "sharpe_annualized", "var_95", "expected_shortfall_95", "max_drawdown",
    )


def repair_holdings(holdings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every holding with the instrument that its symbol means, up to case and outer spaces.

    ``match`` is exact, repaired, ambiguous (several instruments fit) or unknown.
    """
    key = F.lower(F.trim("symbol"))
    listed = instruments.where(F.col("symbol").isNotNull()).select("symbol", key.alias("key")).distinct()
    alike = listed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("symbol").alias("only"))
    exact = listed.select("symbol", F.lit(True).alias("exact"))
    found = holdings.withColumn("key", key).join(exact, "symbol", "left").join(alike, "key", "left")
    match = F.when(F.col("exact"), "exact").when(F.col("n") == 1, "repaired").when(F.col("n") > 1, "ambiguous").otherwise("unknown")
    resolved = F.when(F.col("exact"), F.col("symbol")).when(F.col("n") == 1, F.col("only"))
    return found.select("holding_id", "portfolio_id", "symbol", "weight", match.alias("match"), resolved.alias("resolved_symbol"))
