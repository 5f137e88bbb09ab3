"""Removal of lines that many documents repeat, from levelled sorted runs of line hashes.

``LineRuns`` keeps what is known about lines as runs: Parquet tables sorted by the line's
hash, with the number of documents that hold the line and the greatest id among them. Each
batch of documents adds one run at level 0. ``FANOUT`` runs of a level are merged into one
of the next, so a corpus of many batches leaves few runs to read, and each line is rewritten
once per level only. A batch is stripped by joining its line hashes with the runs.

A hash has 128 bits, so that different lines don't meet by chance. Rows are documents: a
repeated doc_id counts once for each row. A null doc_id lies below all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import fresh_subdir, work_root

MIN_CHARS = 40
MIN_DOCS = 5
FANOUT = 4
#: Lines held by more than this share of all holders are joined by broadcast: there can't be more than its inverse.
HEAVY_SHARE = 1 / 2048


def _keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """Hash of each line's key, or None where the key is short.

    ``bytes.strip`` and ``bytes.lower`` deal with space, \\t to \\r and A-Z only, as a key asks.
    """
    keys = []
    for line in text.split(b"\n"):
        key = line.strip().lower()
        long = len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(key) if long else None)
    return keys


def line_keys(min_chars: int = MIN_CHARS) -> Column:
    """Distinct hashes of a text's lines that have ``min_chars`` code points or more."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        found = (set(_keys(t or b"", min_chars)) - {None} for t in texts.cast(pa.large_binary()).to_pylist())
        return pa.array([sorted(x) for x in found], pa.list_(pa.binary()))

    return keys(F.col("text"))


class LineRuns:
    """Levelled runs of line hashes below ``folder``, which is new for each instance by default."""

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = FANOUT) -> None:
        self._spark, self._fanout = spark, fanout
        self._folder = folder or fresh_subdir(work_root(spark), "line-runs")
        self._levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self._folder}/run-{self._written:05d}"
        run.repartition("key").sortWithinPartitions("key").write.parquet(path)
        self._written += 1
        while len(self._levels) <= level:
            self._levels.append([])
        self._levels[level].append(path)

    def add(self, holders: DataFrame) -> None:
        """Add a batch as a new run; ``holders``: a row (doc_id, key) for each document and line."""
        self._write(holders.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)
        level = 0
        while len(self._levels[level]) >= self._fanout:
            full, self._levels[level] = self._levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self._spark.read.schema("key binary, n_docs long, last_doc long").parquet(*runs)
        return rows.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines that ``min_docs`` documents or more hold, over all runs."""
        runs = [path for level in self._levels for path in level]
        return self._merged(runs).where(F.col("n_docs") >= min_docs)


def _to_drop(holders: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per doc_id, the line hashes it loses: all repeated ones of which it isn't the last holder.

    A line that a large share of the documents hold would send all its holders to one task.
    Such lines are few by definition and are looked up by broadcast.
    """
    total = repeated.agg(F.sum("n_docs")).first()[0] or 0
    heavy = F.broadcast(repeated.where(F.col("n_docs") > total * HEAVY_SHARE).select("key", F.struct("last_doc").alias("heavy")))
    others = repeated.where(F.col("n_docs") <= total * HEAVY_SHARE).select("key", "last_doc")
    looked_up = holders.join(heavy, "key", "left")
    found = looked_up.where(F.col("heavy").isNotNull()).select("doc_id", "key", "heavy.last_doc")
    rest = looked_up.where(F.col("heavy").isNull()).select("doc_id", "key").join(others, "key").select("doc_id", "key", "last_doc")
    losing = found.unionByName(rest).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    return losing.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _strip(min_chars: int, text: Column, keys: Column) -> Column:
    """The text without the lines of these keys, and how many lines it had and lost."""

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def stripped(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, keys in zip(texts.cast(pa.large_binary()).to_pylist(), dropped.to_pylist(), strict=True):
            text = text or b""
            n_lines.append(text.count(b"\n") + 1)
            if keys:
                gone = set(keys)
                lines = [x for x, key in zip(text.split(b"\n"), _keys(text, min_chars), strict=True) if key not in gone]
                n_dropped.append(n_lines[-1] - len(lines))
                text = b"\n".join(lines)
            else:
                n_dropped.append(0)
            kept.append(text)
        arrays = [pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.StructArray.from_arrays(arrays, names=["text", "n_lines", "n_dropped"])

    return stripped(text, keys)


def strip_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, batches: int = 4) -> DataFrame:
    """``docs`` with a column ``stripped`` (text, n_lines, n_dropped) instead of ``text``.

    A line's key is the line without white space at its ends, in lower case (A-Z). Keys of
    ``min_chars`` code points or more that ``min_docs`` documents or more hold lose all their
    lines except in the document with the greatest id. Other lines stay, joined by ``\\n``. A
    null or empty text has one empty line. The other columns pass through.

    The line hashes are written once, in ``batches`` parts that become runs one by one.
    """
    spark = docs.sparkSession
    folder = fresh_subdir(work_root(spark), "line-keys")
    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(line_keys(min_chars)).alias("key"))
    held.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))).write.partitionBy("batch").parquet(folder)
    holders = spark.read.schema("doc_id long, key binary, batch int").parquet(folder)
    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(holders.where(F.col("batch") == batch).select("doc_id", "key"))
    dropped = _to_drop(holders.select("doc_id", "key"), runs.repeated(min_docs))
    rest = [c for c in docs.columns if c != "text"]
    side = dropped.select(F.struct("doc_id").alias("__of"), F.col("keys").alias("__keys"))
    joined = docs.join(side, docs["doc_id"].cast("long").eqNullSafe(side["__of.doc_id"]), "left")
    return joined.select(*(docs[c] for c in rest), _strip(min_chars, docs["text"], side["__keys"]).alias("stripped"))
