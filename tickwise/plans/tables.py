"""Loading the input tables of one data folder.

A data folder holds one Parquet table per name: ``price_bars``,
``raw_payloads``, ``instruments``, ``portfolio_holdings`` and
``macro_observations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources import tables as T


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_price_bars(spark, T.table_path(folder, "price_bars"))


def raw_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_raw_payloads(spark, T.table_path(folder, "raw_payloads"))


def instruments(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_instruments(spark, T.table_path(folder, "instruments"))


def holdings(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_holdings(spark, T.table_path(folder, "portfolio_holdings"))


def macro(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_macro(spark, T.table_path(folder, "macro_observations"))
