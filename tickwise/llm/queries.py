"""Corpus jobs over the tables of one folder: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    fingerprints,
    lines,
    main_text,
    mixing,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    repeats,
    rules,
)
from tickwise.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out() -> F.Column:
    """Documents kept from fitting: those whose id has remainder 2."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, by a model fitted on labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = quality.fit(docs, _table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality.score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD_FROM).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in windows of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses as repeated, and a digest of what it keeps."""
    stripped = lines.strip_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return stripped.select("doc_id", "stripped.n_lines", "stripped.n_dropped", F.sha2("stripped.text", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document, and whether the quality rules keep it."""
    return rules.apply_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


#: Token shares that a training mix should have by language.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed documents with their language as label."""
    reviewed = _table(spark, folder, "labels").select("doc_id").distinct()
    return _table(spark, folder, "documents").select("doc_id", F.col("lang").alias("label")).join(reviewed, "doc_id")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix with the wanted share of tokens per language."""
    docs, domains = _table(spark, folder, "documents"), list(LANGUAGE_SHARES)
    model = mixing.fit(docs, language_labels(spark, folder), domains)
    members = docs.select("doc_id", mixing.membership(model)("text").alias("m")).select("doc_id", "m.tokens", "m.posterior").checkpoint()
    steps = mixing.solve(members, list(LANGUAGE_SHARES.values()))
    rated = members.withColumn("rate", mixing.rate(F.col("posterior"), steps))
    shares = (F.col("posterior")[d].alias(f"share_{domain}") for d, domain in enumerate(domains))
    return rated.select("doc_id", "tokens", *shares, "rate", mixing.copies(F.col("rate"), F.col("doc_id")).alias("copies"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return main_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal values replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), "corpus-key-1")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links between near duplicates connect."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document recur elsewhere, and a digest of the others."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def fingerprints_compared(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited form and to the next document."""
    return fingerprints.compare_with_next(_table(spark, folder, "documents"))
