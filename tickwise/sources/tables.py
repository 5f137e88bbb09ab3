"""Readers for the input tables, each with its fixed schema.

Every reader takes the table's location (any Hadoop-compatible URI) and
projects to the declared columns and types, so tickers such as ``0412345``
stay text and a column-pruned plan reads only what a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.schemas import (
    BAR_SCHEMA,
    HOLDING_SCHEMA,
    INSTRUMENT_SCHEMA,
    MACRO_SCHEMA,
    RAW_PAYLOAD_SCHEMA,
)


def _read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_price_bars(spark: SparkSession, path: str) -> DataFrame:
    """Curated bars of every snapshot day: symbol, date, OHLC, volume, dt."""
    return _read_typed(spark, path, BAR_SCHEMA)


def read_raw_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Every vendor response as fetched: fetch_id, symbol, dt, fetched_at, payload."""
    return _read_typed(spark, path, RAW_PAYLOAD_SCHEMA)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Instrument master, one row per listed symbol."""
    return _read_typed(spark, path, INSTRUMENT_SCHEMA)


def read_holdings(spark: SparkSession, path: str) -> DataFrame:
    """Portfolio holding lines."""
    return _read_typed(spark, path, HOLDING_SCHEMA)


def read_macro(spark: SparkSession, path: str) -> DataFrame:
    """Macroeconomic observations with their publication vintages."""
    return _read_typed(spark, path, MACRO_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
