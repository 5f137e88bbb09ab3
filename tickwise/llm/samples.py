"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> tuple[dict[str, list[bytes]], dict[str, int]]:
    """Texts of ``docs`` (doc_id, text) by label, ``rows_per_label`` of each at most, and each label's count.

    ``labels`` has doc_id and label. Rows are chosen by a hash of the id, before any text is read,
    so that the choice doesn't depend on how tables are stored. Rows without an id, a label or
    a text are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).select("doc_id", F.col("label").cast("string"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, rows_per_label / count).otherwise(share)
    chosen = F.broadcast(known.where(draw < share).distinct().limit(2 * rows_per_label * max(1, len(counts))))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id").select("label", draw.alias("draw"), "text")
    taken: dict[str, list[bytes]] = {label: [] for label in counts}
    for row in sorted(rows.collect()):
        if len(taken[row["label"]]) < rows_per_label:
            taken[row["label"]].append(row["text"].encode())
    return taken, counts
