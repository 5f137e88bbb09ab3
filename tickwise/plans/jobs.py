"""Pipeline jobs over a data folder, each ``(spark, folder)``.

Jobs write below the session's shared work folder (``spark.checkpoint.dir``) and return what they
stored, read back lazily.  Tables that a rerun replaces lie at :func:`table_location`; jobs that replay
arrivals or build a whole lake begin in a fresh folder.  The
snapshot day of the daily jobs defaults to the newest day of the raw log
that curation accepts for the whole fetch list.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars, curation, investigation, portfolio, portfolio_risk, simulation, splits
from tickwise.plans import analytics, incremental, pipeline
from tickwise.plans import tables as T
from tickwise.session import fresh_subdir, work_root
from tickwise.sources import lake


def _run_folder(spark: SparkSession, job: str) -> str:
    return fresh_subdir(work_root(spark), job)


def table_location(spark: SparkSession, folder: str, name: str) -> str:
    """Where the jobs over ``folder`` keep the table ``name``, the same in every run.

    Names are those of the functions here, and ``var_exceptions``, ``holdings_for_review``, ``unresolved_holdings``, ``raw_lake``,
    ``bar_lake``, ``backfill_lake``, ``quarantine`` and ``caught_up``, which holds a lake, a quarantine and the fact tables.
    """
    return f"{work_root(spark)}/tables/{re.sub('[^A-Za-z0-9.-]+', '_', folder).strip('_')}/{name}"


def _database_name(job: str) -> str:
    return f"{job}_{uuid.uuid4().hex[:8]}"


def fetch_list(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> DataFrame:
    """The given symbols, or else the tracked instruments."""
    if symbols is None:
        return curation.tracked_symbols(T.instruments(spark, folder))
    return spark.createDataFrame([(s,) for s in symbols], "symbol string").distinct()


def default_snapshot_day(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> str:
    """Newest snapshot day of the raw log that curates cleanly for the tracked symbols."""
    raw = T.raw_payloads(spark, folder)
    day = pipeline.latest_curable_day(raw, fetch_list(spark, folder, symbols))
    if day is None:
        raise pipeline.CurationError("no snapshot day of the raw log can be curated")
    return day


def land_raw_snapshot_for(spark: SparkSession, folder: str, dt: str, symbols: list[str] | None = None) -> DataFrame:
    listed = fetch_list(spark, folder, symbols)
    return pipeline.land_raw_snapshot(T.raw_payloads(spark, folder), listed, dt, table_location(spark, folder, "raw_lake"))


def default_landing_day(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> str:
    """Newest snapshot day of the raw log whose tracked responses all pass the landing screen."""
    raw = T.raw_payloads(spark, folder)
    day = pipeline.latest_landable_day(raw, fetch_list(spark, folder, symbols))
    if day is None:
        raise curation.ScreeningError("no snapshot day of the raw log passes the landing screen")
    return day


def land_raw_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return land_raw_snapshot_for(spark, folder, default_landing_day(spark, folder))


def curate_prices_for(spark: SparkSession, folder: str, dt: str, symbols: list[str] | None = None) -> DataFrame:
    listed = fetch_list(spark, folder, symbols)
    return pipeline.curate_prices(T.raw_payloads(spark, folder), listed, dt, table_location(spark, folder, "bar_lake"))


def curate_prices(spark: SparkSession, folder: str) -> DataFrame:
    return curate_prices_for(spark, folder, default_snapshot_day(spark, folder))


def curate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    lake_root, quarantine = (table_location(spark, folder, name) for name in ("backfill_lake", "quarantine"))
    return pipeline.curate_backfill(T.raw_payloads(spark, folder), lake_root, quarantine)


def register_curated_table(spark: SparkSession, folder: str) -> DataFrame:
    """The bar table stands for the curated folders: stored as the CSV lake, then registered."""
    root = _run_folder(spark, "registered-lake")
    pipeline.seed_curated_lake(T.price_bars(spark, folder), root)
    return pipeline.register_curated_table(spark, root, _database_name("market"))


def daily_refresh_for(
    spark: SparkSession, folder: str, dt: str, fail_on_anomalies: bool = True, symbols: list[str] | None = None
) -> DataFrame:
    """Seeds a fresh lake with the existing bar snapshots, then runs the daily refresh for ``dt``."""
    root = _run_folder(spark, "daily-refresh")
    pipeline.seed_curated_lake(T.price_bars(spark, folder), root)
    listed = fetch_list(spark, folder, symbols)
    return pipeline.daily_refresh(
        T.raw_payloads(spark, folder),
        listed,
        dt,
        root,
        database=_database_name("market"),
        fail_on_anomalies=fail_on_anomalies,
    )


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily refresh of the default day, reporting instead of raising on anomalies."""
    return daily_refresh_for(spark, folder, default_snapshot_day(spark, folder), fail_on_anomalies=False)


def catch_up_refresh_for(spark: SparkSession, folder: str, fail_on_anomalies: bool = True) -> DataFrame:
    """Brings the bars and all fact tables up to date from the whole raw log."""
    root = table_location(spark, folder, "caught_up")
    return pipeline.catch_up_refresh(T.raw_payloads(spark, folder), T.price_bars(spark, folder), root, fail_on_anomalies)


def catch_up_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Catches up with the raw log, reporting anomalies by symbol instead of raising."""
    return catch_up_refresh_for(spark, folder, fail_on_anomalies=False)


def merge_latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merges every snapshot day on its own into the latest bars, the first one twice."""
    root = _run_folder(spark, "latest-bars")
    bars = T.price_bars(spark, folder)
    days = incremental.snapshot_days(bars)
    incremental.store_by_day(bars, f"{root}/days")
    incremental.merge_each(spark, f"{root}/table", days + days[:1], lambda day: incremental.stored_day(spark, f"{root}/days", day))
    return incremental.read_latest_bars(spark, f"{root}/table")


def incremental_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the snapshot days one by one, in order, to the bar facts; returns their daily returns."""
    root = _run_folder(spark, "bar-facts")
    incremental.replay_bar_facts(spark, f"{root}/table", T.price_bars(spark, folder))
    return incremental.maintained_returns(spark, f"{root}/table")


def _stored_fact(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> DataFrame:
    location = table_location(spark, folder, name)
    lake.refresh_parquet_table(rows, location)
    return spark.read.parquet(location)


def split_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the stored table of bars restated for splits."""
    return _stored_fact(spark, folder, "split_adjusted_bars", splits.split_adjusted_bars(analytics.latest_bars(spark, folder)))


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the stored table of bar versions."""
    return _stored_fact(spark, folder, "bar_version_history", bars.bar_versions(T.price_bars(spark, folder)))


def portfolio_var_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Tests each portfolio's value at risk, and stores the days that broke it as a table of their own."""
    returns = analytics.portfolio_daily_returns(spark, folder)
    forecasts = _stored_fact(spark, folder, "var_forecasts", portfolio_risk.value_at_risk_forecasts(returns))
    _stored_fact(spark, folder, "var_exceptions", forecasts.where(portfolio_risk.is_exception()))
    return portfolio_risk.backtest(forecasts)


def repair_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Matches holdings to instruments, and stores those without a clear match for review."""
    matched = portfolio_risk.repair_holdings(T.holdings(spark, folder), T.instruments(spark, folder))
    stored = _stored_fact(spark, folder, "repair_holdings", matched)
    _stored_fact(spark, folder, "holdings_for_review", stored.where(F.col("resolved_symbol").isNull()))
    return stored


def _repaired_returns(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    """Daily returns of portfolios over their resolved ``lines``, free of splits."""
    held = lines.where(F.col("resolved_symbol").isNotNull()).select("portfolio_id", F.col("resolved_symbol").alias("symbol"), "weight")
    return portfolio.portfolio_daily_returns(held, splits.split_free_returns(analytics.latest_bars(spark, folder)))


def portfolio_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of each portfolio over repaired holdings and split-free returns; stores its unresolved lines as a table."""
    matched = portfolio_risk.repair_holdings(T.holdings(spark, folder), T.instruments(spark, folder))
    lines = _stored_fact(spark, folder, "risk_report_holdings", matched)
    unresolved = lines.where(F.col("resolved_symbol").isNull()).select("holding_id", "portfolio_id", "symbol", "weight")
    _stored_fact(spark, folder, "unresolved_holdings", unresolved)
    return portfolio_risk.risk_report(lines, _stored_fact(spark, folder, "risk_report_returns", _repaired_returns(spark, folder, lines)))


def portfolio_loss_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-day value at risk of each portfolio over repaired holdings and split-free returns."""
    matched = portfolio_risk.repair_holdings(T.holdings(spark, folder), T.instruments(spark, folder))
    return simulation.simulated_loss(_repaired_returns(spark, folder, matched))


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in the history of tracked symbols, over the bar lake and the bars that the raw log would add."""
    fetched = curate_backfill(spark, folder).select("symbol", "date")
    known = T.price_bars(spark, folder).select("symbol", "date").unionByName(fetched)
    return investigation.refetch_plan(T.instruments(spark, folder), known)


def fct_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the stored table of daily returns."""
    return _stored_fact(spark, folder, "fct_daily_returns", analytics.daily_returns(spark, folder))


def fct_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the stored table of anomalies."""
    return _stored_fact(spark, folder, "fct_anomalies", analytics.anomalies(spark, folder))


def fct_sharpe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the stored table of Sharpe ratios."""
    return _stored_fact(spark, folder, "fct_sharpe_ratio", analytics.sharpe_ratio(spark, folder))
