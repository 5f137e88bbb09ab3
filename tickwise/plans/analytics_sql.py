"""Plain SQL statements of the analytic reports, for cross-checking.

Each constant is a standalone query over views named like the input tables
(``price_bars``, ``raw_payloads``, ``instruments``, ``portfolio_holdings``,
``macro_observations``).  They restate what the DataFrame jobs in
:mod:`tickwise.plans.analytics` compute, written the way a SQL engine without
``try_divide`` needs it (``x / nullif(y, 0)``), so the tests can run them on a
second engine and compare results.  Parameterised reports use the defaults of
their jobs.
"""

from __future__ import annotations

# One bar per (symbol, date): the newest snapshot's row.
LATEST_BARS_SQL = """
SELECT symbol, date, open, high, low, close, volume, dt
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY dt DESC) AS rn
  FROM price_bars
) ranked
WHERE rn = 1
"""

_FEATURES_CTE = f"""
latest AS ({LATEST_BARS_SQL}),
features AS (
  SELECT symbol, date, close, volume,
         lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
         avg(volume) OVER (PARTITION BY symbol ORDER BY date
                           ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS avg_volume_20
  FROM latest
),
returns AS (
  SELECT symbol, date AS trade_date, close AS close_price,
         close / nullif(prev_close, 0) - 1 AS daily_return,
         volume, avg_volume_20
  FROM features
  WHERE prev_close IS NOT NULL
),
anomalies AS (
  SELECT symbol, trade_date, close_price, volume, daily_return, volume_multiple,
         CAST(CASE WHEN abs(daily_return) > 0.05 THEN 1 ELSE 0 END AS INTEGER) AS flag_big_move,
         CAST(CASE WHEN volume_multiple > 3 THEN 1 ELSE 0 END AS INTEGER) AS flag_vol_spike
  FROM (
    SELECT *, volume / nullif(avg_volume_20, 0) AS volume_multiple FROM returns
  ) m
  WHERE abs(daily_return) > 0.05 OR volume_multiple > 3
)
"""

# Daily simple return per symbol and trading day.
DAILY_RETURNS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, trade_date, close_price, daily_return FROM returns
"""

# Price-jump and volume-spike anomalies.
ANOMALIES_SQL = f"""
WITH {_FEATURES_CTE}
SELECT * FROM anomalies
"""

_SHARPE_COLUMNS = """
  count(daily_return) AS n_returns,
  avg(daily_return) AS mean_return,
  stddev_samp(daily_return) AS stddev_return,
  avg(daily_return) / nullif(stddev_samp(daily_return), 0) AS sharpe_daily,
  avg(daily_return) / nullif(stddev_samp(daily_return), 0) * sqrt(252) AS sharpe_annualized
"""

# Per-symbol Sharpe ratio, risk-free rate 0, 252 periods a year.
SHARPE_RATIO_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, {_SHARPE_COLUMNS} FROM returns GROUP BY symbol
"""

# Sharpe ratio per symbol and calendar year.
SHARPE_BY_YEAR_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, {_SHARPE_COLUMNS}
FROM returns GROUP BY symbol, year(trade_date)
"""

# Anomaly gate over all history (the count and whether it is zero).
ANOMALY_GATE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT count(*) AS anomaly_count, count(*) = 0 AS passed FROM anomalies
"""

# Anomaly gate from 2026-01-01 on.
ANOMALY_GATE_SINCE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT count(*) AS anomaly_count, count(*) = 0 AS passed
FROM anomalies WHERE trade_date >= DATE '2026-01-01'
"""

# Returns on trading days of 2024, computed over all history.
RETURNS_IN_RANGE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, trade_date, close_price, daily_return FROM returns
WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

# Anomalies on trading days of 2024, computed over all history.
ANOMALIES_IN_RANGE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT * FROM anomalies WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

# Five largest absolute returns per trading day.
TOP_MOVERS_DAILY_SQL = f"""
WITH {_FEATURES_CTE}
SELECT trade_date, CAST(rnk AS INTEGER) AS rank, symbol, daily_return
FROM (
  SELECT trade_date, symbol, daily_return,
         row_number() OVER (PARTITION BY trade_date
                            ORDER BY abs(daily_return) DESC, symbol COLLATE "C" ASC) AS rnk
  FROM returns WHERE daily_return IS NOT NULL
) r
WHERE rnk <= 5
"""

# Symbols up, down, flat and without a return per trading day.
DAILY_BREADTH_SQL = f"""
WITH {_FEATURES_CTE}
SELECT trade_date,
       count(*) FILTER (WHERE daily_return > 0) AS n_up,
       count(*) FILTER (WHERE daily_return < 0) AS n_down,
       count(*) FILTER (WHERE daily_return = 0) AS n_flat,
       count(*) FILTER (WHERE daily_return IS NULL) AS n_null
FROM returns GROUP BY trade_date
"""

# Compounded return from the first return to each day (NULL counts as 0).
CUMULATIVE_RETURNS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, trade_date,
       product(1 + coalesce(daily_return, 0))
         OVER (PARTITION BY symbol ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cumulative_return
FROM returns
"""

# Largest peak-to-trough fall of compounded value and the day it bottomed.
MAX_DRAWDOWN_SQL = f"""
WITH {_FEATURES_CTE},
growth AS (
  SELECT symbol, trade_date,
         product(1 + coalesce(daily_return, 0))
           OVER (PARTITION BY symbol ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM returns
),
dd AS (
  SELECT symbol, trade_date,
         g / greatest(max(g) OVER (PARTITION BY symbol ORDER BY trade_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) - 1 AS drawdown
  FROM growth
)
SELECT symbol, least(min(drawdown), 0) AS max_drawdown,
       -- the running product is summed in a different order here, so equal
       -- drawdowns are compared at 12 significant digits to find the first day
       CASE WHEN min(drawdown) < 0
            THEN arg_min(trade_date, (round(drawdown, 12), trade_date)) END AS trough_date
FROM dd GROUP BY symbol
"""

# Compounded return per symbol and calendar month.
MONTHLY_RETURNS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, date_trunc('month', trade_date)::DATE AS month,
       count(daily_return) AS n_returns,
       CASE WHEN count(daily_return) > 0 THEN product(1 + daily_return) - 1 END AS monthly_return
FROM returns GROUP BY symbol, date_trunc('month', trade_date)
"""

# Trailing 20-return volatility.
ROLLING_VOLATILITY_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, trade_date,
       count(daily_return) OVER w AS n_in_window,
       stddev_samp(daily_return) OVER w AS volatility,
       stddev_samp(daily_return) OVER w * sqrt(252) AS volatility_annualized
FROM returns
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# Trailing 20-return Sharpe ratio.
ROLLING_SHARPE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, trade_date,
       count(daily_return) OVER w AS n_in_window,
       avg(daily_return) OVER w / nullif(stddev_samp(daily_return) OVER w, 0) AS sharpe_daily,
       avg(daily_return) OVER w / nullif(stddev_samp(daily_return) OVER w, 0) * sqrt(252)
         AS sharpe_annualized
FROM returns
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# Anomaly rows and distinct symbols per listing venue.
ANOMALIES_BY_EXCHANGE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT i.exchange, count(*) AS n_anomalies, count(DISTINCT a.symbol) AS n_symbols
FROM anomalies a LEFT JOIN instruments i ON a.symbol = i.symbol
GROUP BY i.exchange
"""

# Anomaly counts by kind per symbol.
ANOMALY_SUMMARY_BY_SYMBOL_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, count(*) AS n_anomalies,
       count(*) FILTER (WHERE flag_big_move = 1) AS n_big_moves,
       count(*) FILTER (WHERE flag_vol_spike = 1) AS n_vol_spikes,
       count(*) FILTER (WHERE flag_big_move = 1 AND flag_vol_spike = 1) AS n_both,
       min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM anomalies GROUP BY symbol
"""

# Market-wide anomaly counts per trading day.
ANOMALY_COUNTS_BY_DAY_SQL = f"""
WITH {_FEATURES_CTE}
SELECT a.trade_date, count(*) AS n_anomalies,
       count(*) FILTER (WHERE flag_big_move = 1) AS n_big_moves,
       count(*) FILTER (WHERE flag_vol_spike = 1) AS n_vol_spikes,
       (SELECT count(*) FROM returns r WHERE r.trade_date = a.trade_date) AS n_symbols_with_returns
FROM anomalies a GROUP BY a.trade_date
"""

# Breaks of more than 7 calendar days between consecutive bars.
TRADING_GAPS_SQL = f"""
WITH latest AS ({LATEST_BARS_SQL}),
nexts AS (
  SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date FROM latest
)
SELECT symbol, date AS gap_start, next_date AS gap_end,
       CAST(next_date - date AS INTEGER) AS gap_days
FROM nexts WHERE next_date IS NOT NULL AND next_date - date > 7
"""

# Trading days whose bar changed between snapshots.
SNAPSHOT_RESTATEMENTS_SQL = """
WITH per_dt AS (SELECT DISTINCT symbol, date, open, high, low, close, volume, dt FROM price_bars)
SELECT symbol, date AS trade_date,
       count(DISTINCT dt) AS n_snapshots,
       count(DISTINCT (open, high, low, close, volume)) AS n_versions,
       arg_min_null(close, dt) AS first_close,
       arg_max_null(close, dt) AS last_close
FROM per_dt
GROUP BY symbol, date
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
"""

# Defect counts per snapshot day.
BAR_QUALITY_COUNTS_SQL = """
SELECT dt, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_bars p2 WHERE p2.dt = p.dt) d)
         AS n_repeated,
       count(*) FILTER (WHERE close IS NULL) AS n_null_close,
       count(*) FILTER (WHERE close = 0) AS n_zero_close,
       count(*) FILTER (WHERE volume = 0) AS n_zero_volume
FROM price_bars p GROUP BY dt
"""

# Ten most recent returns of the index fund ZQIX.
LATEST_RETURNS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT symbol, trade_date, close_price, daily_return FROM returns
WHERE symbol = 'ZQIX' ORDER BY trade_date DESC LIMIT 10
"""

# Weighted daily return per portfolio.
PORTFOLIO_DAILY_RETURNS_SQL = f"""
WITH {_FEATURES_CTE},
pdr AS (
  SELECT h.portfolio_id, r.trade_date,
         sum(h.weight * r.daily_return) AS portfolio_return,
         count(*) AS n_priced
  FROM portfolio_holdings h JOIN returns r ON h.symbol = r.symbol
  WHERE h.weight IS NOT NULL AND r.daily_return IS NOT NULL
  GROUP BY h.portfolio_id, r.trade_date
)
"""

PORTFOLIO_RETURNS_SQL = PORTFOLIO_DAILY_RETURNS_SQL + "SELECT * FROM pdr"

# Sharpe ratio of each portfolio's daily returns.
PORTFOLIO_SHARPE_SQL = PORTFOLIO_DAILY_RETURNS_SQL + """
SELECT portfolio_id, count(*) AS n_days,
       avg(portfolio_return) AS mean_return,
       stddev_samp(portfolio_return) AS stddev_return,
       avg(portfolio_return) / nullif(stddev_samp(portfolio_return), 0) AS sharpe_daily,
       avg(portfolio_return) / nullif(stddev_samp(portfolio_return), 0) * sqrt(252) AS sharpe_annualized
FROM pdr GROUP BY portfolio_id
"""

# Historical one-day 95% value at risk and expected shortfall.
PORTFOLIO_VALUE_AT_RISK_SQL = PORTFOLIO_DAILY_RETURNS_SQL + """,
ranked AS (
  SELECT portfolio_id, portfolio_return,
         row_number() OVER (PARTITION BY portfolio_id ORDER BY portfolio_return) AS pos,
         count(*) OVER (PARTITION BY portfolio_id) AS n
  FROM pdr
)
SELECT portfolio_id, max(n) AS n_days,
       -max(portfolio_return) AS var_95,
       -avg(portfolio_return) AS expected_shortfall_95
FROM ranked
WHERE pos <= greatest(1, CAST(ceil(0.05 * n) AS BIGINT))
GROUP BY portfolio_id
"""

# Return correlation of every pair of holdings within a portfolio.
PORTFOLIO_PAIR_CORRELATIONS_SQL = f"""
WITH {_FEATURES_CTE},
held AS (
  SELECT DISTINCT portfolio_id, symbol FROM portfolio_holdings
  WHERE symbol IN (SELECT symbol FROM returns)
),
pairs AS (
  SELECT a.portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b
  FROM held a JOIN held b ON a.portfolio_id = b.portfolio_id
  WHERE a.symbol COLLATE "C" < b.symbol COLLATE "C"
),
stats AS (
  SELECT p.symbol_a, p.symbol_b, count(*) AS n_common,
         covar_samp(ra.daily_return, rb.daily_return) AS cov,
         var_samp(ra.daily_return) AS var_a, var_samp(rb.daily_return) AS var_b
  FROM (SELECT DISTINCT symbol_a, symbol_b FROM pairs) p
  JOIN returns ra ON ra.symbol = p.symbol_a AND ra.daily_return IS NOT NULL
  JOIN returns rb ON rb.symbol = p.symbol_b AND rb.trade_date = ra.trade_date
                  AND rb.daily_return IS NOT NULL
  GROUP BY p.symbol_a, p.symbol_b
)
SELECT p.portfolio_id, p.symbol_a, p.symbol_b, coalesce(s.n_common, 0) AS n_common,
       CASE WHEN s.n_common >= 2 THEN s.cov / nullif(sqrt(s.var_a * s.var_b), 0) END AS correlation
FROM pairs p LEFT JOIN stats s ON p.symbol_a = s.symbol_a AND p.symbol_b = s.symbol_b
"""

# Beta of each symbol against the index fund ZQIX.
BETA_TO_BENCHMARK_SQL = f"""
WITH {_FEATURES_CTE},
bench AS (SELECT trade_date, daily_return AS rb FROM returns
          WHERE symbol = 'ZQIX' AND daily_return IS NOT NULL),
j AS (
  SELECT r.symbol, r.daily_return AS ra, b.rb
  FROM returns r LEFT JOIN bench b ON r.trade_date = b.trade_date AND r.daily_return IS NOT NULL
  WHERE r.symbol <> 'ZQIX'
)
SELECT symbol, count(rb) AS n_common,
       CASE WHEN count(rb) >= 2 THEN covar_samp(ra, rb) / nullif(var_samp(rb), 0) END AS beta
FROM j GROUP BY symbol
"""

_CURRENT_MACRO_CTE = """
current_obs AS (
  SELECT series_id, obs_date, value FROM (
    SELECT series_id, obs_date, value,
           row_number() OVER (PARTITION BY series_id, obs_date ORDER BY vintage_date DESC) AS rn
    FROM macro_observations
  ) v WHERE rn = 1 AND value IS NOT NULL
)
"""

# Each bar with every macro series' latest current value on or before its date.
MACRO_ASOF_BARS_SQL = f"""
WITH latest AS ({LATEST_BARS_SQL}), {_CURRENT_MACRO_CTE}
SELECT l.symbol, l.trade_date, c.series_id, c.obs_date, c.value
FROM (SELECT latest.symbol, latest.date AS trade_date, s.series_id
      FROM latest CROSS JOIN (SELECT DISTINCT series_id FROM macro_observations) s) l
ASOF JOIN current_obs c ON l.series_id = c.series_id AND l.trade_date >= c.obs_date
"""

# Macro series as known on 2024-06-30.
MACRO_POINT_IN_TIME_SQL = """
SELECT series_id, obs_date, value, vintage_date FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY vintage_date DESC) AS rn
  FROM macro_observations WHERE vintage_date <= DATE '2024-06-30'
) v WHERE rn = 1
"""

# Sharpe ratio of returns in excess of the as-of three-month bill rate.
EXCESS_SHARPE_RATIO_SQL = f"""
WITH {_FEATURES_CTE}, {_CURRENT_MACRO_CTE},
bill AS (SELECT obs_date, value FROM current_obs WHERE series_id = 'BILL_3M'),
ex AS (
  SELECT r.symbol, r.daily_return - b.value / 100.0 / 252 AS excess
  FROM (SELECT * FROM returns WHERE daily_return IS NOT NULL) r
  ASOF JOIN bill b ON r.trade_date >= b.obs_date
)
SELECT symbol, count(excess) AS n_returns, avg(excess) AS mean_excess,
       stddev_samp(excess) AS stddev_excess,
       avg(excess) / nullif(stddev_samp(excess), 0) AS sharpe_daily,
       avg(excess) / nullif(stddev_samp(excess), 0) * sqrt(252) AS sharpe_annualized
FROM ex GROUP BY symbol
"""

# First five bars of the newest snapshot day.
PREVIEW_BARS_SQL = """
SELECT symbol, date, open, high, low, close, volume, dt FROM price_bars
WHERE dt = (SELECT max(dt) FROM price_bars)
ORDER BY symbol, date LIMIT 5
"""

# Tracked symbols without a raw response on a snapshot day of the log.
MISSING_RAW_SYMBOLS_SQL = """
SELECT d.dt, i.symbol
FROM (SELECT DISTINCT dt FROM raw_payloads) d, instruments i
WHERE i.tracked
  AND NOT EXISTS (SELECT 1 FROM raw_payloads r WHERE r.symbol = i.symbol AND r.dt = d.dt)
"""

# Rows per snapshot day of the bar lake, repeats included.
SNAPSHOT_ROW_COUNTS_SQL = """
SELECT dt, CAST(count(*) AS BIGINT) AS row_count
FROM price_bars
GROUP BY dt
"""

# Big moves at usual volume that a split by a simple ratio explains.
SPLIT_CANDIDATES_SQL = f"""
WITH {_FEATURES_CTE},
moves AS (
  SELECT symbol, date AS trade_date, prev_close, close AS close_price,
         volume / nullif(avg_volume_20, 0) AS volume_multiple
  FROM features
  WHERE abs(close / nullif(prev_close, 0) - 1) > 0.05
),
tried AS (
  SELECT m.*, ratio AS split_ratio, close_price / prev_close / ratio - 1 AS adjusted_return
  FROM moves m, (SELECT unnest([1/10, 1/5, 1/4, 1/3, 1/2, 2, 3, 4, 5, 10]::DOUBLE[]) AS ratio) r
  WHERE NOT coalesce(volume_multiple > 3, false)
)
SELECT symbol, trade_date, prev_close, close_price, split_ratio, adjusted_return, volume_multiple
FROM tried WHERE abs(adjusted_return) <= 0.05
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY abs(adjusted_return), split_ratio) = 1
"""

# Bars restated for the splits after them.
SPLIT_ADJUSTED_BARS_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL}),
splits AS ({SPLIT_CANDIDATES_SQL}),
later AS (
  SELECT b.symbol, b.date, product(s.split_ratio) AS factor
  FROM bars b JOIN splits s ON s.symbol = b.symbol AND s.trade_date > b.date
  GROUP BY b.symbol, b.date
),
factors AS (
  SELECT b.*, coalesce(l.factor, 1) AS factor
  FROM bars b LEFT JOIN later l ON l.symbol = b.symbol AND l.date = b.date
)
SELECT symbol, date, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, volume / factor AS volume, factor
FROM factors
"""

# Stated versions of each bar and the snapshot days between which they held.
BAR_VERSIONS_SQL = """
WITH stated AS (SELECT DISTINCT symbol, date, open, high, low, close, volume, dt FROM price_bars),
marked AS (
  SELECT *, CASE WHEN (open, high, low, close, volume) IS NOT DISTINCT FROM
                      lag((open, high, low, close, volume)) OVER (PARTITION BY symbol, date ORDER BY dt)
                 THEN 0 ELSE 1 END AS changed
  FROM stated
),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY symbol, date ORDER BY dt) AS version FROM marked),
versions AS (
  SELECT symbol, date, open, high, low, close, volume, version, min(dt) AS valid_from, count(*) AS n_snapshots
  FROM numbered GROUP BY ALL
)
SELECT symbol, date, open, high, low, close, volume, valid_from,
       lead(valid_from) OVER (PARTITION BY symbol, date ORDER BY valid_from) AS valid_to, n_snapshots
FROM versions
"""

# Delay of each snapshot day's final responses, in seconds after the day began.
VENDOR_LATENCY_SQL = """
WITH chosen AS (
  SELECT dt, (epoch_us(fetched_at) - epoch_us(dt::TIMESTAMP)) / 1e6 AS delay
  FROM raw_payloads
  QUALIFY row_number() OVER (PARTITION BY symbol, dt ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT dt, count(*) AS n_symbols, count(*) FILTER (WHERE delay >= 86400) AS n_late,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM chosen GROUP BY dt
"""

# Share of each portfolio's variance by symbol.
RISK_CONTRIBUTIONS_SQL = PORTFOLIO_DAILY_RETURNS_SQL + """,
added AS (
  SELECT h.portfolio_id, h.symbol, r.trade_date, sum(h.weight * r.daily_return) AS added
  FROM portfolio_holdings h JOIN returns r ON h.symbol = r.symbol
  WHERE h.weight IS NOT NULL AND r.daily_return IS NOT NULL
  GROUP BY h.portfolio_id, h.symbol, r.trade_date
),
held AS (SELECT portfolio_id, symbol, count(*) AS n_priced_days FROM added GROUP BY portfolio_id, symbol)
SELECT h.portfolio_id, h.symbol, h.n_priced_days,
       CASE WHEN min(p.portfolio_return) < max(p.portfolio_return)
            THEN covar_pop(coalesce(a.added, 0), p.portfolio_return) / var_pop(p.portfolio_return) END AS risk_share
FROM held h JOIN pdr p ON p.portfolio_id = h.portfolio_id
LEFT JOIN added a ON a.portfolio_id = h.portfolio_id AND a.symbol = h.symbol AND a.trade_date = p.trade_date
GROUP BY h.portfolio_id, h.symbol, h.n_priced_days
"""

# Days on which a portfolio lost more than the value at risk of the 252 returns before.
VAR_BACKTEST_SQL = PORTFOLIO_DAILY_RETURNS_SQL + """,
windows AS (
  SELECT portfolio_id, trade_date, portfolio_return,
         list(portfolio_return) OVER (PARTITION BY portfolio_id ORDER BY trade_date
                                      ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING) AS earlier
  FROM pdr
),
forecasts AS (
  SELECT *, CASE WHEN len(earlier) = 252 THEN -list_sort(earlier)[13] END AS forecast FROM windows
)
SELECT portfolio_id, count(forecast) AS n_tested,
       count(*) FILTER (WHERE portfolio_return < -forecast) AS n_exceptions,
       count(*) FILTER (WHERE portfolio_return < -forecast) / nullif(count(forecast), 0) AS exception_rate,
       max(trade_date) FILTER (WHERE portfolio_return < -forecast) AS last_exception
FROM forecasts GROUP BY portfolio_id
"""

# Holdings matched to instruments up to case and outer spaces.
REPAIR_HOLDINGS_SQL = """
WITH alike AS (
  SELECT lower(trim(symbol, ' ')) AS key, count(DISTINCT symbol) AS n, min(symbol) AS only_symbol
  FROM instruments WHERE symbol IS NOT NULL GROUP BY key
),
found AS (
  SELECT h.*, h.symbol IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL) AS exact, a.n, a.only_symbol
  FROM portfolio_holdings h LEFT JOIN alike a ON a.key = lower(trim(h.symbol, ' '))
)
SELECT holding_id, portfolio_id, symbol, weight,
       CASE WHEN exact THEN 'exact' WHEN n = 1 THEN 'repaired' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS match,
       CASE WHEN exact THEN symbol WHEN n = 1 THEN only_symbol END AS resolved_symbol
FROM found
"""

# Runs of consecutive anomalous bars per symbol (gaps and islands over bar numbers).
ANOMALY_STREAKS_SQL = f"""
WITH {_FEATURES_CTE},
numbered AS (
  SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bar_no
  FROM returns
),
flagged AS (
  SELECT n.symbol, n.trade_date, n.bar_no
  FROM numbered n JOIN anomalies a ON a.symbol = n.symbol AND a.trade_date = n.trade_date
),
labelled AS (
  SELECT *, bar_no - row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS run FROM flagged
)
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, CAST(count(*) AS BIGINT) AS n_bars
FROM labelled
GROUP BY symbol, run
"""

# Anomalies with their context.
ANOMALY_INVESTIGATION_SQL = f"""
WITH {_FEATURES_CTE},
market AS (SELECT trade_date, median(daily_return) AS market_return FROM returns GROUP BY trade_date),
restatements AS ({SNAPSHOT_RESTATEMENTS_SQL}),
splits AS ({SPLIT_CANDIDATES_SQL}),
neighbours AS (
  SELECT symbol, date, lag(date) OVER w AS before, lead(date) OVER w AS after FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT a.symbol, a.trade_date, i.name, a.daily_return, a.flag_big_move, a.flag_vol_spike, m.market_return,
       CAST(a.trade_date - n.before AS INTEGER) AS gap_days,
       EXISTS (SELECT 1 FROM restatements r WHERE r.symbol = a.symbol AND r.trade_date IN (a.trade_date, n.before)) AS restated,
       s.split_ratio, r.daily_return AS next_return
FROM anomalies a
JOIN neighbours n ON n.symbol = a.symbol AND n.date = a.trade_date
LEFT JOIN market m ON m.trade_date = a.trade_date
LEFT JOIN instruments i ON i.symbol = a.symbol
LEFT JOIN splits s ON s.symbol = a.symbol AND s.trade_date = a.trade_date
LEFT JOIN returns r ON r.symbol = a.symbol AND r.trade_date = n.after
"""

# Holes in the history of tracked symbols, over the bar lake alone.
LAKE_HOLES_SQL = """
WITH days AS (SELECT DISTINCT date FROM price_bars),
expected AS (
  SELECT i.symbol, d.date, row_number() OVER (PARTITION BY i.symbol ORDER BY d.date DESC) AS back
  FROM instruments i JOIN days d ON (i.listed_on IS NULL OR d.date >= i.listed_on) AND (i.delisted_on IS NULL OR d.date < i.delisted_on)
  WHERE i.tracked
),
missing AS (SELECT e.* FROM expected e ANTI JOIN price_bars b ON b.symbol = e.symbol AND b.date = e.date)
SELECT symbol, count(*) AS n_missing, min(date) AS first_missing, max(date) AS last_missing,
       CASE WHEN max(back) <= 100 THEN 'compact' ELSE 'full' END AS outputsize
FROM missing GROUP BY symbol
"""

# Anomalies after each snapshot day's run, compared with those after the run before: a full rebuild for every day.
ANOMALY_ALERT_LOG_SQL = """
WITH days AS (SELECT dt, lead(dt) OVER (ORDER BY dt) AS next_dt FROM (SELECT DISTINCT dt FROM price_bars)),
latest AS (
  SELECT d.dt, d.next_dt, b.symbol, b.date, b.close, b.volume
  FROM days d JOIN (SELECT DISTINCT symbol, date, close, volume, dt FROM price_bars) b ON b.dt <= d.dt
  QUALIFY row_number() OVER (PARTITION BY d.dt, b.symbol, b.date ORDER BY b.dt DESC) = 1
),
features AS (
  SELECT *, lag(close) OVER w AS prev_close, avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS avg_volume_20
  FROM latest WINDOW w AS (PARTITION BY dt, symbol ORDER BY date)
),
anomalies AS (
  SELECT dt, next_dt, symbol, date AS trade_date, close / nullif(prev_close, 0) - 1 AS daily_return,
         volume / nullif(avg_volume_20, 0) AS volume_multiple,
         CAST(coalesce(abs(daily_return) > 0.05, false) AS INTEGER) AS flag_big_move,
         CAST(coalesce(volume_multiple > 3, false) AS INTEGER) AS flag_vol_spike
  FROM features WHERE prev_close IS NOT NULL AND (flag_big_move = 1 OR flag_vol_spike = 1)
)
SELECT a.dt, symbol, trade_date, 'raised' AS change, daily_return, volume_multiple, flag_big_move, flag_vol_spike
FROM anomalies a ANTI JOIN anomalies p ON a.dt = p.next_dt AND a.symbol = p.symbol AND a.trade_date = p.trade_date
UNION ALL
SELECT next_dt, symbol, trade_date, 'withdrawn', daily_return, volume_multiple, flag_big_move, flag_vol_spike
FROM anomalies a
ANTI JOIN anomalies n ON n.dt = a.next_dt AND a.symbol = n.symbol AND a.trade_date = n.trade_date
WHERE next_dt IS NOT NULL
"""
