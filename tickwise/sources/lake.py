"""The data lake's folders: raw documents, curated bars and fact tables.

Layout below a lake root (any Hadoop-compatible URI):

* ``raw/symbol=S/dt=D/``: one vendor document per symbol and snapshot day,
  stored as UTF-8 text.
* ``prices_daily_csv/dt=D/``: curated bars of one snapshot day, CSV with a
  header, each symbol's bars sorted by date.
* ``<fact table>/``: Parquet fact tables, rebuilt in full.

Every write that lands part of a partitioned folder uses dynamic partition
overwrite, so a rerun replaces exactly the partitions it writes and leaves all
others alone.  Readers pass explicit schemas: partition inference would turn
a ticker such as ``0412345`` into a number.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tickwise.schemas import BAR_COLUMNS, BAR_SCHEMA
from tickwise.sources import arrivals

RAW_FOLDER = "raw"
CURATED_FOLDER = "prices_daily_csv"

_RAW_TEXT_SCHEMA = StructType(
    [
        StructField("value", StringType()),
        StructField("symbol", StringType()),
        StructField("dt", DateType()),
    ]
)


def raw_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/{RAW_FOLDER}"


def curated_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/{CURATED_FOLDER}"


def write_raw(docs: DataFrame, root: str) -> None:
    """Lands ``symbol, dt, payload`` rows, one document per (symbol, dt) folder.

    Hash-partitioning on the folder keys puts each folder's single row in one
    task, so each folder receives one file; only the folders written are
    replaced.
    """
    (
        docs.select("payload", "symbol", "dt")
        .repartition("symbol", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol", "dt")
        .text(root)
    )


def scan_raw(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Raw documents as ``symbol, dt, payload`` text (whole files, UTF-8).

    With ``dt`` only that day's folders are listed.  The text sink ends every
    document with one newline, which is removed again here.
    """
    path = f"{root.rstrip('/')}/symbol=*/dt={dt}" if dt else root
    reader = spark.read.schema(_RAW_TEXT_SCHEMA).option("basePath", root)
    df = reader.text(path, wholetext=True)
    body = F.col("value")
    payload = F.when(body.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(body)
    return df.select("symbol", "dt", payload.alias("payload"))


def write_curated_csv(bars: DataFrame, root: str) -> None:
    """Writes bars as CSV with a header under ``dt=D``, replacing only those days.

    Bars are ranged by (dt, symbol) over the tasks, so a small day lies in one
    or two files, and a symbol keeps white space at its ends.
    """
    (
        bars.select(*BAR_COLUMNS)
        .repartitionByRange("dt", "symbol")
        .sortWithinPartitions("dt", "symbol", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("dt")
        .csv(root)
    )


def write_quarantine(rejected: DataFrame, location: str) -> None:
    """Stores rejected responses under ``dt=D``, replacing only those days."""
    days = rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt")
    days.parquet(location)


def empty_days(rows: DataFrame, root: str, file_format: str, days: list[date]) -> None:
    """Empties stored days that have no rows any more, which a partitioned write can't. ``rows`` gives the columns."""
    none = rows.sparkSession.createDataFrame([], rows.drop("dt").schema)
    for day in days:
        if arrivals.exists(rows.sparkSession, f"{root}/dt={day}"):
            none.write.mode("overwrite").format(file_format).option("header", True).save(f"{root}/dt={day}")


def scan_curated_csv(spark: SparkSession, root: str) -> DataFrame:
    """Curated bars of every snapshot day, typed by the fixed bar schema."""
    return (
        spark.read.schema(BAR_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .csv(root)
        .select(*BAR_COLUMNS)
    )


def refresh_parquet_table(rows: DataFrame, location: str, table: str | None = None, count: bool = True) -> int | None:
    """Full refresh of a fact table stored as Parquet at ``location``.

    With ``table`` the result is also registered in the session catalog under
    that name.  Returns the stored row count, read from the written files,
    unless ``count`` is false.
    """
    writer = rows.write.mode("overwrite").format("parquet").option("path", location)
    if table:
        writer.saveAsTable(table)
    else:
        writer.save()
    return rows.sparkSession.read.parquet(location).count() if count else None


def register_partitioned_csv(
    spark: SparkSession, database: str, table: str, location: str, database_location: str | None = None
) -> str:
    """Creates the database and the dt-partitioned bar table if missing, then finds partitions.

    ``RECOVER PARTITIONS`` lists the folders below ``location``, so snapshot
    days written since an earlier registration become visible; registering
    again is a no-op otherwise.  Returns the qualified table name.
    """
    if database_location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{database_location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {name} (
          symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE,
          close DOUBLE, volume BIGINT, dt DATE
        )
        USING csv
        OPTIONS (header 'true')
        PARTITIONED BY (dt)
        LOCATION '{location}'
        """
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(f"{database}.{table}")
    return name
