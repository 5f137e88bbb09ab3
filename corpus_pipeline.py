"""Prepares a corpus for training: from raw documents to packed token windows, in five stages.

Each stage takes the session, the documents that the stage before left, and the folder of the
tables, and returns the documents that go on. ``run`` stores what each stage returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import lines, mixing, near_duplicates, packing, quality, queries
from tickwise.session import fresh_subdir, work_root
from tickwise.sources.tables import table_path


#: Small, as workers still hold memory of the stages before.
MEMO_WORDS = 200_000


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier takes for good."""
    model = quality.fit(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(quality.score(model)("text") >= quality.GOOD_FROM)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    whole = F.struct(*(c for c in docs.columns if c != "text")).alias("row")  # so that no name can clash
    stripped = lines.strip_repeated_lines(docs.select("doc_id", "text", whole))
    changed = {"text": F.col("stripped.text"), "n_chars": F.length("stripped.text").cast("long")}
    return stripped.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that each language has its share of the tokens."""
    reviewed = spark.read.parquet(table_path(folder, "labels")).select("doc_id").distinct()
    labelled = docs.select("doc_id", F.col("lang").alias("label")).join(reviewed, "doc_id")
    return mixing.mix(docs, labelled, queries.LANGUAGE_SHARES)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in windows of 2048."""
    return packing.pack(docs, queries.tokenizer_path(), memo_words=MEMO_WORDS)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents, each stored and read again; returns the packed windows."""
    root = fresh_subdir(work_root(spark), "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{root}/stage-{number}")
        docs = spark.read.parquet(f"{root}/stage-{number}")
    return docs
