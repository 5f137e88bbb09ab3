"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_COLUMNS = ["open", "high", "low", "close"]

# One curated bar as stated by one snapshot day (dt).
BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("dt", DateType()),
    ]
)
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]

RAW_PAYLOAD_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("symbol", StringType()),
        StructField("dt", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

INSTRUMENT_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("exchange", StringType()),
        StructField("currency", StringType()),
        StructField("asset_type", StringType()),
        StructField("listed_on", DateType()),
        StructField("delisted_on", DateType()),
        StructField("tracked", BooleanType()),
    ]
)

HOLDING_SCHEMA = StructType(
    [
        StructField("holding_id", LongType()),
        StructField("portfolio_id", LongType()),
        StructField("portfolio_name", StringType()),
        StructField("symbol", StringType()),
        StructField("weight", DoubleType()),
    ]
)

MACRO_SCHEMA = StructType(
    [
        StructField("series_id", StringType()),
        StructField("obs_date", DateType()),
        StructField("value", DoubleType()),
        StructField("vintage_date", DateType()),
    ]
)

RETURNS_COLUMNS = ["symbol", "trade_date", "close_price", "daily_return"]
ANOMALY_COLUMNS = [
    "symbol",
    "trade_date",
    "close_price",
    "volume",
    "daily_return",
    "volume_multiple",
    "flag_big_move",
    "flag_vol_spike",
]
SHARPE_COLUMNS = [
    "n_returns",
    "mean_return",
    "stddev_return",
    "sharpe_daily",
    "sharpe_annualized",
]
FLAG_TYPE = IntegerType()
