"""Removal of passages that occur twice or more anywhere in the corpus, byte by byte.

Every start of ``length`` bytes in a text is a suffix, and suffixes are sorted only as deep as
``length``, most significant digit first. The digits are chosen so that most suffixes settle
together. The first is the window's rarest-looking part: the run of ``GRAM`` bytes with the
least hash. Neighbouring windows share it, and equal windows have the same one at the same
place, so a block of neighbours is sorted as one row. Blocks alone in their group hold no
repeat. The second digit is the whole text under a block: where it recurs, all windows of the
block do. Only what is left, windows near the ends of a passage, is sorted by its own bytes.

What recurs within one part of the input, about a megabyte, is known to recur before anything is
sorted. The first one stands for the others there, so a very common passage adds one row a
megabyte to its group, however many texts hold it.

A window is compared by a hash of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.shingles import SpanHashes, chunks

LENGTH = 200
GRAM = 100

_BLOCK = "key long, gram long, whole long, start long, stop long, known boolean"
_WINDOW = "key long, window long, start long, stop long, known boolean"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _blocks(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same least gram: owner, gram, hash of all bytes under them, first and last start."""
    gram = min(GRAM, length)
    counts = np.maximum(np.diff(edges) - length + 1, 0)
    if not counts.sum():
        return (np.zeros(0, np.int64),) * 5
    spans, places = SpanHashes(data), np.arange(len(data) - gram + 1)
    grams = spans.of(places, places + gram)
    bits = np.uint64(int(len(data)).bit_length())
    ranked = (grams >> bits << bits) | places.astype(np.uint64)
    least = (_least(ranked, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(owner)) + np.repeat(edges[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    at = least[starts]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(first[1:], len(at)) - 1
    begin, end, place = starts[first], starts[last], at[first]
    # Blocks with the same bytes can only be equal if their gram lies at the same place in them.
    whole = spans.of(begin, end + length) + (place - begin).astype(np.uint64)
    offset = edges[:-1][owner[first]]
    return owner[first], grams[place].view(np.int64), whole.view(np.int64), begin - offset, end - offset


def _with_first_ones(owner: np.ndarray, digits: list[np.ndarray], start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """The rows with only the first of those alike in their last digit, and whether each is ``known`` to recur.

    The others follow as runs of neighbouring starts. They are known to recur, so they need no
    group: numbers take the place of their first digit, which spreads them.
    """
    order = np.argsort(digits[-1], kind="stable")
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = digits[-1][order][1:] != digits[-1][order][:-1]
    first, known = np.empty(len(order), bool), np.empty(len(order), bool)
    first[order], known[order] = new[:-1], ~(new[:-1] & new[1:])

    other, begin, end = owner[~first], start[~first], stop[~first]
    head = np.ones(len(other) + 1, bool)
    head[1:-1] = (other[1:] != other[:-1]) | (begin[1:] != end[:-1] + 1)
    other, begin, end = other[head[:-1]], begin[head[:-1]], end[head[1:]]
    spread = [np.arange(len(other)), *[np.zeros(len(other), np.int64)] * (len(digits) - 1)]
    rest = other, *spread, begin, end, np.ones(len(other), bool)
    return tuple(np.concatenate([a[first], b]) for a, b in zip((owner, *digits, start, stop, known), rest, strict=True))


def _sorted_blocks(docs: DataFrame, length: int) -> DataFrame:
    """Blocks whose gram recurs: ``settled`` where all windows do, ``open`` where single ones must be looked at."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for at, data, edges in chunks(batch.column(1)):
                owner, gram, whole, start, stop = _blocks(data, edges, length)
                owner, *rest = _with_first_ones(owner, [gram, whole], start, stop)
                yield pa.record_batch([pa.array(x) for x in (keys[at + owner], *rest)], names=["key", "gram", "whole", "start", "stop", "known"])

    group = Window.partitionBy("gram").orderBy("whole")
    before, after = F.lag("whole").over(group), F.lead("whole").over(group)
    rows = docs.select("key", "text").mapInArrow(blocks, _BLOCK).select("*", before.alias("before"), after.alias("after"))
    same = lambda c: F.coalesce(F.col(c) == F.col("whole"), F.lit(False))
    other = lambda c: F.coalesce(F.col(c) != F.col("whole"), F.lit(False))
    settled = F.col("known") | same("before") | same("after")
    # One or two of the equal blocks stand for them all when single windows are compared.
    flagged = rows.select("key", "gram", "start", "stop", settled.alias("settled"), (other("before") | other("after")).alias("open"))
    return flagged.where(F.col("settled") | F.col("open"))


def _merged(spans: list[int]) -> list[tuple[int, int]]:
    """First and last starts of the packed spans, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, more in sorted(divmod(x, 1 << 32) for x in spans):
        if out and start <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(out[-1][1], start + more)
        else:
            out.append((start, start + more))
    return out


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts with their spans (key, start, stop). Copies of a text share their spans.

    A span is packed into one number, as a text has less than 2 ** 31 bytes. Spans grow with the
    texts, so they are never broadcast.
    """
    packed = spans.select("key", (F.shiftleft("start", 32) + F.col("stop") - F.col("start")).alias("span"))
    return docs.join(packed.groupBy("key").agg(F.collect_set("span").alias("spans")).hint("merge"), "key", how)


def _repeated_windows(docs: DataFrame, blocks: DataFrame, length: int) -> DataFrame:
    """Windows of the blocks that recur among them: key, first and last start."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = [k for k, key in enumerate(batch.column("key").to_pylist()) if key not in seen and not seen.add(key)]
            if not new:  # copies of texts that this task has dealt with
                continue
            batch = batch.take(pa.array(new))
            keys, spans = batch.column("key").to_pylist(), batch.column("spans").to_pylist()
            for at, data, edges in chunks(batch.column("text")):
                hashes = SpanHashes(data)
                found = [(keys[at + d], begin + x, begin + y + 1, begin) for d, begin in enumerate(edges[:-1].tolist()) for x, y in _merged(spans[at + d])]
                key, first, stop, begin = (np.array(x, np.int64) for x in zip(*found, strict=True))
                sizes = stop - first
                places = np.arange(sizes.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
                starts = places - np.repeat(begin, sizes)
                columns = _with_first_ones(np.repeat(key, sizes), [hashes.of(places, places + length).view(np.int64)], starts, starts)
                yield pa.record_batch([pa.array(x) for x in columns], names=["key", "window", "start", "stop", "known"])

    # All columns of the texts stay, so that this join and the last one read the same shuffled texts.
    rows = _with_spans(docs, blocks, "inner").mapInArrow(windows, _WINDOW)
    group = Window.partitionBy("window").orderBy("key")
    twin = F.col("known") | F.coalesce(F.lag("start").over(group), F.lead("start").over(group)).isNotNull()
    return rows.select("key", "start", "stop", twin.alias("twin")).where("twin").drop("twin")


def _cut(length: int) -> F.Column:
    @F.arrow_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist(), strict=True):
            text = text or b""
            if not found:
                rows.append((text, len(text), 0, 0))
                continue
            change = np.zeros(len(text) + 1, np.int64)
            start, more = np.divmod(np.array(found, np.int64), 1 << 32)
            np.add.at(change, start, 1)
            np.add.at(change, start + more + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), n_spans))
        kinds = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    return cut(F.col("text"), F.col("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``cut`` (kept, n_bytes, n_removed, n_spans) of every document (doc_id, text).

    Each byte goes that lies in ``length`` bytes which also start anywhere else, in the same text
    or another; all copies go. Strings are judged on the texts as they come. ``kept`` is binary, as
    a cut may part the bytes of a character. A null text is empty.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    blocks = _sorted_blocks(docs, length).checkpoint()
    spans = blocks.where("settled").select("key", "start", "stop").unionByName(_repeated_windows(docs, blocks.where("open"), length))
    return _with_spans(docs, spans, "left").select("doc_id", _cut(length).alias("cut"))
