"""Every report with a SQL statement returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import duck
from tests.frames import difference
from tickwise.operators import investigation
from tickwise.plans import analytics, jobs, tables
from tickwise.plans import analytics_sql as SQL


def lake_holes(spark, folder):
    return investigation.refetch_plan(tables.instruments(spark, folder), tables.price_bars(spark, folder))


REPORTS = {
    "latest_bars": (analytics.latest_bars, SQL.LATEST_BARS_SQL),
    "daily_returns": (analytics.daily_returns, SQL.DAILY_RETURNS_SQL),
    "anomalies": (analytics.anomalies, SQL.ANOMALIES_SQL),
    "sharpe_ratio": (analytics.sharpe_ratio, SQL.SHARPE_RATIO_SQL),
    "anomaly_gate": (analytics.anomaly_gate_counts, SQL.ANOMALY_GATE_SQL),
    "anomaly_gate_since": (analytics.anomaly_gate_since_report, SQL.ANOMALY_GATE_SINCE_SQL),
    "returns_in_range": (analytics.returns_in_range, SQL.RETURNS_IN_RANGE_SQL),
    "anomalies_in_range": (analytics.anomalies_in_range, SQL.ANOMALIES_IN_RANGE_SQL),
    "top_movers_daily": (analytics.top_movers_daily, SQL.TOP_MOVERS_DAILY_SQL),
    "daily_breadth": (analytics.daily_breadth, SQL.DAILY_BREADTH_SQL),
    "sharpe_by_year": (analytics.sharpe_by_year, SQL.SHARPE_BY_YEAR_SQL),
    "cumulative_returns": (analytics.cumulative_returns, SQL.CUMULATIVE_RETURNS_SQL),
    "monthly_returns": (analytics.monthly_returns, SQL.MONTHLY_RETURNS_SQL),
    "max_drawdown": (analytics.max_drawdown, SQL.MAX_DRAWDOWN_SQL),
    "rolling_volatility": (analytics.rolling_volatility, SQL.ROLLING_VOLATILITY_SQL),
    "rolling_sharpe": (analytics.rolling_sharpe, SQL.ROLLING_SHARPE_SQL),
    "anomalies_by_exchange": (analytics.anomalies_by_exchange, SQL.ANOMALIES_BY_EXCHANGE_SQL),
    "anomaly_summary_by_symbol": (analytics.anomaly_summary_by_symbol, SQL.ANOMALY_SUMMARY_BY_SYMBOL_SQL),
    "anomaly_counts_by_day": (analytics.anomaly_counts_by_day, SQL.ANOMALY_COUNTS_BY_DAY_SQL),
    "trading_gaps": (analytics.trading_gaps, SQL.TRADING_GAPS_SQL),
    "snapshot_restatements": (analytics.snapshot_restatements, SQL.SNAPSHOT_RESTATEMENTS_SQL),
    "bar_quality_counts": (analytics.bar_quality_counts, SQL.BAR_QUALITY_COUNTS_SQL),
    "latest_returns": (analytics.latest_returns, SQL.LATEST_RETURNS_SQL),
    "preview_bars": (analytics.preview_bars, SQL.PREVIEW_BARS_SQL),
    "portfolio_daily_returns": (analytics.portfolio_daily_returns, SQL.PORTFOLIO_RETURNS_SQL),
    "portfolio_sharpe": (analytics.portfolio_sharpe, SQL.PORTFOLIO_SHARPE_SQL),
    "portfolio_value_at_risk": (analytics.portfolio_value_at_risk, SQL.PORTFOLIO_VALUE_AT_RISK_SQL),
    "portfolio_pair_correlations": (analytics.portfolio_pair_correlations, SQL.PORTFOLIO_PAIR_CORRELATIONS_SQL),
    "beta_to_benchmark": (analytics.beta_to_benchmark, SQL.BETA_TO_BENCHMARK_SQL),
    "macro_asof_bars": (analytics.macro_asof_bars, SQL.MACRO_ASOF_BARS_SQL),
    "macro_point_in_time": (analytics.macro_point_in_time, SQL.MACRO_POINT_IN_TIME_SQL),
    "excess_sharpe_ratio": (analytics.excess_sharpe_ratio, SQL.EXCESS_SHARPE_RATIO_SQL),
    "missing_raw_symbols": (analytics.missing_raw_symbols, SQL.MISSING_RAW_SYMBOLS_SQL),
    "anomaly_streaks": (analytics.anomaly_streaks, SQL.ANOMALY_STREAKS_SQL),
    "split_candidates": (analytics.split_candidates, SQL.SPLIT_CANDIDATES_SQL),
    "split_adjusted_bars": (jobs.split_adjusted_bars, SQL.SPLIT_ADJUSTED_BARS_SQL),
    "bar_version_history": (jobs.bar_version_history, SQL.BAR_VERSIONS_SQL),
    "anomaly_investigation": (analytics.anomaly_investigation, SQL.ANOMALY_INVESTIGATION_SQL),
    "lake_holes": (lake_holes, SQL.LAKE_HOLES_SQL),
    "anomaly_alert_log": (analytics.anomaly_alert_log, SQL.ANOMALY_ALERT_LOG_SQL),
    "vendor_latency": (analytics.vendor_latency, SQL.VENDOR_LATENCY_SQL),
    "portfolio_risk_contributions": (analytics.portfolio_risk_contributions, SQL.RISK_CONTRIBUTIONS_SQL),
    "portfolio_var_backtest": (jobs.portfolio_var_backtest, SQL.VAR_BACKTEST_SQL),
    "repair_holdings": (jobs.repair_holdings, SQL.REPAIR_HOLDINGS_SQL),
}

# Ratios of sums and square roots may differ in the last digits between engines.
LOOSE = {"sharpe_ratio", "sharpe_by_year", "portfolio_sharpe", "portfolio_pair_correlations",
         "beta_to_benchmark", "excess_sharpe_ratio", "rolling_volatility", "rolling_sharpe",
         "portfolio_value_at_risk", "cumulative_returns", "monthly_returns", "max_drawdown"}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, name, folder_fixture, request):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = REPORTS[name]
    got = job(spark, folder).toPandas()
    want = duck(folder).execute(sql).df()
    assert difference(got, want, rel=1e-6 if name in LOOSE else 1e-9) is None
