"""Streaming jobs over a data folder, each ``(spark, folder)``.

The input table lands in a fresh folder in two arrival waves of several
files each, in an order unrelated to dates.  The stream runs over the first
wave, stops, and is started again from its checkpoint after the second wave
lands, the way a scheduled incremental job resumes; the result is read from
the job's maintained table once every row has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans import incremental
from tickwise.plans import tables as T
from tickwise.session import fresh_subdir, work_root
from tickwise.sources import lake
from tickwise.streaming import jobs as S

# Files per arrival wave for each partition of the input, and micro-batches that take them.
FILES_PER_WAVE = 4
BATCHES_PER_WAVE = 2


def _waves(rows: DataFrame) -> list[DataFrame]:
    wave = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(2))
    return [rows.where(wave == 0), rows.where(wave == 1)]


def _run_in_waves(spark: SparkSession, rows: DataFrame, job: str, start) -> str:
    """Lands ``rows`` in two waves, running ``start(source, root, checkpoint, files_per_batch)`` after each."""
    root = fresh_subdir(work_root(spark), job)
    source, checkpoint = f"{root}/incoming", f"{root}/progress"
    for i, wave in enumerate(_waves(rows)):
        landed = S.land_files(wave, source, FILES_PER_WAVE, salt=f"{job}-{i}")
        start(source, root, checkpoint, -(-landed // BATCHES_PER_WAVE))
    return root


def stream_latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    root = _run_in_waves(
        spark,
        T.price_bars(spark, folder),
        "stream-latest-bars",
        lambda src, root, cp, n: S.stream_latest_bars(spark, src, f"{root}/table", cp, n),
    )
    return incremental.read_latest_bars(spark, f"{root}/table")


def _bar_facts_root(spark: SparkSession, folder: str, job: str) -> str:
    return _run_in_waves(
        spark,
        T.price_bars(spark, folder),
        job,
        lambda src, root, cp, n: S.stream_bar_facts(spark, src, f"{root}/table", cp, n),
    )


def stream_fct_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    root = _bar_facts_root(spark, folder, "stream-anomalies")
    return incremental.maintained_anomalies(spark, f"{root}/table")


def stream_anomaly_count(spark: SparkSession, folder: str) -> DataFrame:
    root = _bar_facts_root(spark, folder, "stream-anomaly-count")
    count = F.lit(incremental.count_anomalies(spark, f"{root}/table")).cast("long")
    return spark.range(1).select(count.alias("anomaly_count"), (count == 0).alias("passed"))


def stream_payload_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = _run_in_waves(
        spark,
        T.raw_payloads(spark, folder),
        "stream-status-counts",
        lambda src, root, cp, n: S.stream_responses(spark, src, f"{root}/responses", cp, n),
    )
    return S.status_counts_of(S.read_responses(spark, f"{root}/responses"))


def stream_curate_raw(spark: SparkSession, folder: str) -> DataFrame:
    root = _run_in_waves(
        spark,
        T.raw_payloads(spark, folder),
        "stream-curate-raw",
        lambda src, root, cp, n: S.stream_curate_raw(spark, src, root, cp, n),
    )
    return lake.scan_curated_csv(spark, lake.curated_root(root))
