"""Analytic jobs over a data folder: one function per report, each ``(spark, folder)``.

Each job reads the tables it needs with their fixed schemas and returns a
lazy DataFrame; nothing is collected.  Parameterised reports have a ``*_for``
variant taking the parameters; the plain job uses the documented defaults
(or a day derived from the data where the report needs one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import checks, curation, investigation, macro, portfolio, portfolio_risk, replay, reports, returns, risk, splits
from tickwise.operators import payloads as PL
from tickwise.plans import tables as T

# Benchmark symbol used by the beta report and the default symbol of the
# latest-returns lookup: the broad index fund.
DEFAULT_BENCHMARK = "ZQIX"
# Default report window of the in-range reports (inclusive).
DEFAULT_RANGE = ("2024-01-01", "2024-12-31")
# Default first trading day counted by the limited anomaly gate.
DEFAULT_SINCE = "2026-01-01"
# Default knowledge day of the point-in-time macro view.
DEFAULT_AS_OF = "2024-06-30"


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.latest_bars(T.price_bars(spark, folder))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.daily_returns(T.price_bars(spark, folder))


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return returns.anomalies(T.price_bars(spark, folder))


def sharpe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return risk.sharpe_ratio(daily_returns(spark, folder))


def anomaly_gate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly count over all history and whether the gate passes (no raise)."""
    return checks.anomaly_count(anomalies(spark, folder))


def anomaly_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly gate over all history: raises stating the count when it is above 0."""
    counts = anomaly_gate_counts(spark, folder)
    checks.enforce_anomaly_gate(counts)
    return counts


def anomaly_gate_since_counts(spark: SparkSession, folder: str, since: str) -> DataFrame:
    return checks.anomaly_count(anomalies(spark, folder), since=since)


def anomaly_gate_since(spark: SparkSession, folder: str, since: str) -> DataFrame:
    """Anomaly gate from trading day ``since`` on: raises stating the count when it is above 0."""
    counts = anomaly_gate_since_counts(spark, folder, since)
    checks.enforce_anomaly_gate(counts)
    return counts


def returns_in_range_for(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    return returns.in_date_range(daily_returns(spark, folder), start, end)


def anomalies_in_range_for(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    return returns.in_date_range(anomalies(spark, folder), start, end)


def top_movers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_movers_daily(daily_returns(spark, folder), k=5)


def daily_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_breadth(daily_returns(spark, folder))


def sharpe_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return risk.sharpe_by_year(daily_returns(spark, folder))


def cumulative_returns(spark: SparkSession, folder: str) -> DataFrame:
    return risk.cumulative_returns(daily_returns(spark, folder))


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return risk.monthly_returns(daily_returns(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return risk.max_drawdown(cumulative_returns(spark, folder))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return risk.rolling_volatility(daily_returns(spark, folder), n=20)


def rolling_sharpe(spark: SparkSession, folder: str) -> DataFrame:
    return risk.rolling_sharpe(daily_returns(spark, folder), n=20)


def return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return risk.return_quantiles_approx(daily_returns(spark, folder))


def anomalies_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    return reports.anomalies_by_exchange(anomalies(spark, folder), T.instruments(spark, folder))


def anomaly_summary_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return reports.anomaly_summary_by_symbol(anomalies(spark, folder))


def _flagged_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily return with its anomaly flags."""
    return returns.with_flags(returns.returns_from_features(returns.bar_features(latest_bars(spark, folder))))


def anomaly_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.anomaly_counts_by_day(_flagged_returns(spark, folder))


def trading_gaps_for(spark: SparkSession, folder: str, min_gap_days: int = 7) -> DataFrame:
    return B.trading_gaps(latest_bars(spark, folder), min_gap_days)


def trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return trading_gaps_for(spark, folder, 7)


def snapshot_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return B.snapshot_restatements(T.price_bars(spark, folder))


def bar_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return B.bar_quality_counts(T.price_bars(spark, folder))


def latest_returns_for(spark: SparkSession, folder: str, symbol: str, k: int = 10) -> DataFrame:
    return returns.latest_returns(daily_returns(spark, folder), symbol, k)


def preview_bars_for(spark: SparkSession, folder: str, dt: str, n: int = 5) -> DataFrame:
    return B.preview_bars(T.price_bars(spark, folder), dt, n)


def portfolio_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.portfolio_daily_returns(T.holdings(spark, folder), daily_returns(spark, folder))


def portfolio_sharpe(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.portfolio_sharpe(portfolio_daily_returns(spark, folder))


def portfolio_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.portfolio_value_at_risk(portfolio_daily_returns(spark, folder))


def portfolio_pair_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.portfolio_pair_correlations(T.holdings(spark, folder), daily_returns(spark, folder))


def beta_to_benchmark_for(spark: SparkSession, folder: str, benchmark: str) -> DataFrame:
    return risk.beta_to_benchmark(daily_returns(spark, folder), benchmark)


def beta_to_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return beta_to_benchmark_for(spark, folder, DEFAULT_BENCHMARK)


def _last_bar_date(spark: SparkSession, folder: str) -> str | None:
    return macro.latest_date(T.price_bars(spark, folder), "date")


def macro_asof_bars(spark: SparkSession, folder: str) -> DataFrame:
    return macro.macro_asof_bars(
        latest_bars(spark, folder), T.macro(spark, folder), _last_bar_date(spark, folder)
    )


def macro_point_in_time_for(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    return macro.point_in_time(T.macro(spark, folder), as_of)


def excess_sharpe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return macro.excess_sharpe_ratio(
        daily_returns(spark, folder), T.macro(spark, folder), _last_bar_date(spark, folder)
    )


def payload_status(spark: SparkSession, folder: str) -> DataFrame:
    return PL.payload_status(T.raw_payloads(spark, folder))


def payload_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return PL.payload_status_counts(payload_status(spark, folder))


def bad_bars(spark: SparkSession, folder: str) -> DataFrame:
    return PL.bad_bars(PL.classify(T.raw_payloads(spark, folder)))


def vendor_latency(spark: SparkSession, folder: str) -> DataFrame:
    return PL.vendor_latency(T.raw_payloads(spark, folder))


def split_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return splits.split_candidates(latest_bars(spark, folder))


def portfolio_risk_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio_risk.risk_contributions(T.holdings(spark, folder), daily_returns(spark, folder))


def missing_raw_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return PL.missing_raw_symbols(T.instruments(spark, folder), T.raw_payloads(spark, folder))


def symbol_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return PL.symbol_freshness(
        T.instruments(spark, folder), T.raw_payloads(spark, folder), T.price_bars(spark, folder)
    )


def day_with_most_rows(df: DataFrame, column: str) -> str:
    """The value of a date column holding the most rows (latest on ties), as ISO text."""
    row = df.groupBy(column).count().orderBy(F.col("count").desc(), F.col(column).desc()).first()
    return row[column].isoformat()


def returns_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return returns_in_range_for(spark, folder, *DEFAULT_RANGE)


def anomalies_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies_in_range_for(spark, folder, *DEFAULT_RANGE)


def anomaly_gate_since_report(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly count from :data:`DEFAULT_SINCE` on and whether the gate passes (no raise)."""
    return anomaly_gate_since_counts(spark, folder, DEFAULT_SINCE)


def latest_returns(spark: SparkSession, folder: str) -> DataFrame:
    return latest_returns_for(spark, folder, DEFAULT_BENCHMARK)


def preview_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Preview of the newest snapshot day of the bar lake."""
    newest = macro.latest_date(T.price_bars(spark, folder), "dt")
    return preview_bars_for(spark, folder, newest)


def macro_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    return macro_point_in_time_for(spark, folder, DEFAULT_AS_OF)


def anomaly_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive anomalous bars per symbol."""
    return reports.anomaly_streaks(_flagged_returns(spark, folder))


def anomaly_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies that each snapshot day's run newly raised or withdrew."""
    return replay.anomaly_changes(T.price_bars(spark, folder))


def anomaly_investigation(spark: SparkSession, folder: str) -> DataFrame:
    """Every anomaly with the context that an analyst needs to explain it."""
    return investigation.anomaly_investigation(T.price_bars(spark, folder), T.instruments(spark, folder))


def curation_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked symbols that fail or are skipped on each snapshot day, with the vendor's message."""
    return curation.failure_report(T.raw_payloads(spark, folder), T.instruments(spark, folder))
