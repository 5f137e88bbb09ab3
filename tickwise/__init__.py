"""tickwise: daily market-risk analytics on Spark.

Raw vendor responses are screened and curated into typed daily bars; bars are
reduced to one per symbol and trading day; returns, anomaly flags, Sharpe
ratios and portfolio and macro views are derived with DataFrame operations, so
the same code serves a handful of symbols or a whole market.
"""
