"""Fingerprints of texts from prefix hashes, which show how much of two texts is the same.

The prefix array of a text holds the polynomial hash, modulo a prime, of its first i bytes for
every i. The hash of any span follows from two entries, so equality of spans takes one
comparison and the longest common extension of two places a binary search.

A fingerprint cuts the text at places that the text itself picks, where the hash of the next few
bytes is the least around, and keeps the length and hash of every span between two cuts. An edit
changes the spans next to it alone, so texts of any length that share passages share spans. The
first bytes are cut finely, so that short texts have several spans too.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (911382323, 972663749)
#: Bytes hashed at a place, and how far around it their hash has to be the least. Cuts lie some 33 bytes apart.
GRAM, REACH = 8, 16
#: The same for the first ``FINE`` bytes, with cuts some 5 bytes apart.
FINE, FINE_GRAM, FINE_REACH = 64, 2, 2
#: Longer spans are divided; the length takes a span's lowest 8 bits.
LONGEST = 255



class _Powers:
    """Powers of each base and of its inverse modulo the prime, as many as were needed so far."""

    up = down = np.ones((len(BASES), 1), np.uint64)

    @classmethod
    def grow(cls, n: int) -> None:
        while cls.up.shape[1] < n:
            size = cls.up.shape[1]
            more = [np.array([[pow(b, s * size, PRIME)] for b in BASES], np.uint64) for s in (1, -1)]
            cls.up, cls.down = (np.concatenate([p, p * m % PRIME], axis=1) for p, m in zip((cls.up, cls.down), more, strict=True))


class PrefixHashes:
    """The prefix arrays of one text, for two bases."""

    def __init__(self, text: bytes) -> None:
        data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        _Powers.grow(len(data) + 1)
        self.length = len(data)
        self.sums = np.zeros((len(BASES), len(data) + 1), np.uint64)
        np.cumsum(data * _Powers.up[:, : len(data)] % PRIME, axis=1, out=self.sums[:, 1:])
        self.sums %= PRIME

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of the bytes from ``start`` to ``end``, the same wherever they lie."""
        return tuple(int(x) for x in (self.sums[:, end] + PRIME - self.sums[:, start]) % PRIME * _Powers.down[:, start] % PRIME)

    def spans(self, bounds: np.ndarray) -> np.ndarray:
        """Length and hash, in one number, of every span between two neighbours of ``bounds``."""
        ends = self.sums[:, bounds]
        first, second = (ends[:, 1:] + PRIME - ends[:, :-1]) % PRIME * _Powers.down[:, bounds[:-1]] % PRIME
        return (first << np.uint64(33) | second << np.uint64(2)) & ~np.uint64(LONGEST) | np.diff(bounds).astype(np.uint64)

    def cuts(self, gram: int, reach: int, end: int) -> np.ndarray:
        """Places before ``end`` where the hash of ``gram`` bytes is the least for ``reach``, a power of two, places either way."""
        sums = self.sums[0, : end + 1]
        if len(sums) <= gram:
            return np.zeros(0, np.int64)
        grams = (sums[gram:] + PRIME - sums[:-gram]) % PRIME * _Powers.down[0, : len(sums) - gram] % PRIME
        grams = (grams * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        least, width = np.pad(grams, reach, constant_values=0xFFFFFFFF), 1
        while width < reach:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        return np.flatnonzero((grams < least[: len(grams)]) & (grams <= least[reach + 1 :]))

    def common(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """For how many bytes the texts agree from these places on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: bytes) -> str:
    """A text's fingerprint: equal for equal texts, about a third as long as a long text."""
    hashes = PrefixHashes(text)
    places = hashes.cuts(FINE_GRAM, FINE_REACH, FINE), hashes.cuts(GRAM, REACH, hashes.length)
    bounds = np.unique(np.concatenate([[0], *places, [hashes.length]]))
    if len(wide := np.flatnonzero(np.diff(bounds) > LONGEST)):
        bounds = np.unique(np.concatenate([bounds, *(np.arange(bounds[k], bounds[k + 1], LONGEST) for k in wide)]))
    return base64.b64encode(hashes.spans(bounds).astype("<u8").tobytes()).decode()


def likeness(one: str, other: str) -> float:
    """The share of two texts, from 0 to 1, that lies in spans which their fingerprints show to be the same."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), "<u8") for x in (one, other))
    total = sum(int((x & LONGEST).sum()) for x in (a, b))
    (a, n), (b, m) = (np.unique(x, return_counts=True) for x in (a, b))
    same, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return 2 * int(((same & LONGEST).astype(np.int64) * np.minimum(n[i], m[j])).sum()) / total


def _in_order(docs: DataFrame) -> DataFrame:
    """Documents in partitions by falling doc_id, each with the next partition's first document at its end.

    The ids are cut into ranges at their quantiles. Only each range's greatest id reaches the driver.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), ids.alias("id"), "text")
    edges = docs.select(F.percentile_approx("id", [k / parts for k in range(1, parts)], 100 * parts)).first()[0] or []
    edges = sorted(set(edges), reverse=True)
    part = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e > F.col("id"))) if edges else F.lit(0)
    heads = {r["part"]: r["id"] for r in docs.groupBy(part.alias("part")).agg(F.max("id").alias("id")).collect()}
    order = sorted(heads)
    # The first document of a part also closes the part before; that of the first part closes the last.
    before = {heads[p]: order[k - 1] for k, p in enumerate(order)}
    closes = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("id")) if before else F.lit(None).cast("int")
    own = F.struct(part.cast("int").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(closes.cast("int").alias("part"), F.lit(True).alias("guest"))
    placed = docs.withColumn("at", F.explode(F.filter(F.array(own, guest), lambda x: x["part"].isNotNull())))
    rows = placed.select("at.part", "at.guest", "id", "doc_id", "text")
    # Guests sort last, the one that a part's own order puts first at their head.
    return rows.repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc("id"), F.xxhash64("text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document (doc_id, text) and of an edited form, compared with it and with the next one.

    The next document is the one with the next smaller doc_id; the first follows the last. Rows
    with one doc_id are ordered by a hash of their text; a null doc_id comes last, a null text is
    empty. The edited text has its last third of code points replaced by the next document's
    first ones. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def row(doc_id: int | None, text: str, own: str, following: str, next_own: str) -> tuple:
        replaced = len(text) // 3
        edited = (text[: len(text) - replaced] + following[:replaced]).encode()
        changed = fingerprint(edited)
        return doc_id, len(text), hashlib.sha256(edited).hexdigest(), own, changed, likeness(own, changed), likeness(own, next_own)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for part, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last and last[0] != part:
                    last = None
                if guest and not last:
                    continue
                text = text or ""
                own = fingerprint(text.encode())
                if last:
                    out.append(row(last[1], last[2], last[3], text, own))
                last = None if guest else (part, doc_id, text, own)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True) if out else [[]] * 7, kinds, strict=True)], names=names)

    return _in_order(docs).select("part", "guest", "doc_id", "text").mapInArrow(compared, schema)
