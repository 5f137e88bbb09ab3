"""Packing of tokenised documents into training windows by the sum-of-squares rule.

Each task tokenises its documents and packs them online. A document's last ids, after full
windows were cut off, form one piece. The piece goes on top of the open windows of that
fill level (or into a new window) which minimises the sum of squares of the numbers of open
windows per level. This keeps windows of all levels at hand, so most pieces find one that
they fill. A level array holds the counts; ids are placed in one pass without a shuffle.

Windows still open at the end, or when ``MAX_OPEN`` are open, are poured together with cuts.
Only the last of them is short; it's cut at powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 2048
END_ID = 1
MAX_OPEN = 4096
#: Words whose ids a Python worker remembers unless told otherwise; when full, it starts anew.
MEMO_WORDS = 1_000_000
#: Bytes of text that are tokenised at once, few beside what a worker holds anyway.
CHUNK_BYTES = 1 << 20
#: New words that the tokenizer gets at once, as its results are large.
LEARN_WORDS = 2_000
#: A word and the marks behind it, which the tokenizer always parts.
_MARKS = r"(\pL)([^\s\pL\pN]+)(\s|\z)"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordMemo:
    """Ids of whole texts, put together from the ids of their words.

    The tokenizer drops case and white space, and no token crosses white space, so a text's ids
    are those of its words in turn. Words repeat, so each is tokenised once and its ids are
    copied after that. Marks at a word's end are words of their own here.
    """

    def __init__(self, path: str, limit: int = MEMO_WORDS) -> None:
        self._limit = limit
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._starts, self._pool = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        pool, starts = [self._pool], [self._starts]
        for at in range(0, len(words), LEARN_WORDS):
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(words[at : at + LEARN_WORDS], add_special_tokens=False)]
            starts.append(starts[-1][-1] + np.cumsum([len(x) for x in ids], dtype=np.int64))
            pool.append(np.array(list(chain.from_iterable(ids)), np.uint32))
        self._slots.update(zip(words, range(len(self._slots), len(self._slots) + len(words)), strict=True))
        self._pool, self._starts = np.concatenate(pool), np.concatenate(starts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and where each text's ids end."""
        texts = texts.cast(pa.large_string())
        # Names of special tokens count as written, and a small letter may take an accent that its capital can't.
        # The capital I with a dot is such an accent itself in lower case, and belongs to the marks behind it.
        as_written = pc.match_substring_regex(texts, r"<\||[\x{0130}\x{0300}-\x{036F}]")
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), _MARKS, r"\1 \2\3")
        texts = pc.if_else(as_written, texts, parted) if pc.any(as_written).as_py() else parted
        words = pc.ascii_split_whitespace(texts)
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._slots) + len(distinct) > self._limit:
            self._forget()
        if new := [w for w in distinct if w not in self._slots]:
            self._learn(new)
        slots = np.fromiter(map(self._slots.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()] if distinct else np.zeros(0, np.int64)
        starts = self._starts[slots]
        lengths = self._starts[slots + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._pool[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.cumsum(per_text)]


class LevelArray:
    """Open windows by how full they are, with the sum-of-squares choice among them."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._counts = np.zeros(window + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(window + 1)]

    def place(self, size: int) -> tuple[int | None, int]:
        """Take the window for a piece under the window's size: its number, None for a new one, and its level."""
        # Adding to level h changes the sum by 2 (count[h + size] - count[h]) + 2, or 1 - 2 count[h] if it fills the window.
        counts = self._counts
        after = counts[size:].copy()
        after[-1] = 0
        change = 2 * (after - counts[: len(after)]) + 2
        change[-1] -= 1
        change[0] = 2 * after[0] + 1
        change[1:][counts[1 : len(after)] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        if level == 0:
            return None, 0
        counts[level] -= 1
        return self._open[level].pop(), level

    def put(self, number: int, level: int) -> None:
        """Keep a window that isn't full, at its new level."""
        self._counts[level] += 1
        self._open[level].append(number)


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in PIECES.split(", ")]
    columns = zip(*pieces, strict=True) if pieces else [[] for _ in kinds]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


class _Packer:
    """Packs one task's documents; a piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, window: int, first: int) -> None:
        self._window, self._next = window, first
        self._reset()

    def _reset(self) -> None:
        self._levels, self._held = LevelArray(self._window), {}

    def _number(self) -> int:
        self._next += 1
        return self._next - 1

    def _emit(self, pieces: list[tuple], out: list[tuple]) -> None:
        number, offset = self._number(), 0
        for doc_id, start, ids, total in pieces:
            out.append((doc_id, start, len(ids), ids.tobytes(), total, number, offset))
            offset += len(ids)

    def add(self, doc_id: int | None, ids: np.ndarray, out: list[tuple]) -> None:
        whole = len(ids) - len(ids) % self._window
        for start in range(0, whole, self._window):
            self._emit([(doc_id, start, ids[start : start + self._window], len(ids))], out)
        if whole == len(ids):
            return
        piece = (doc_id, whole, ids[whole:].copy(), len(ids))
        size = len(ids) - whole
        number, level = self._levels.place(size)
        if number is None:
            number = self._number()
            self._held[number] = []
        self._held[number].append(piece)
        if level + size == self._window:
            self._emit(self._held.pop(number), out)
        else:
            self._levels.put(number, level + size)
            if len(self._held) >= MAX_OPEN:
                self.pour(out)

    def pour(self, out: list[tuple]) -> None:
        """Close all open windows by cutting their pieces to fit."""
        left = [p for pieces in self._held.values() for p in pieces]
        self._reset()
        total = sum(len(p[2]) for p in left)
        sizes = [self._window] * (total // self._window)
        rest = total % self._window
        sizes += [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
        at, used = 0, 0
        for size in sizes:
            pieces, room = [], size
            while room:
                doc_id, start, ids, tokens = left[at]
                taken = min(room, len(ids) - used)
                pieces.append((doc_id, start + used, ids[used : used + taken], tokens))
                room, used = room - taken, used + taken
                if used == len(ids):
                    at, used = at + 1, 0
            self._emit(pieces, out)


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID, memo_words: int = MEMO_WORDS) -> DataFrame:
    """Sequences of at most ``window`` ids that hold every document (doc_id, text) once.

    A document's ids are those of its text and ``end_id``; a null or empty text has ``end_id``
    only. Returns a row for each piece of a document: where it ``start``s in the document, its
    ``length`` and ``ids`` (unsigned 32-bit, little-endian), the document's ids in all
    (``doc_tokens``), and its place: ``sequence_id`` and ``offset``. A sequence is full or as
    long as a power of two. Rows are documents: a repeated doc_id is packed once for each row.
    ``tokenizer_path`` must exist on every executor, and the tokenizer must drop white space.
    Fewer ``memo_words`` save memory and cost time; the result stays the same.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _memo(tokenizer_path, memo_words)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_BYTES)))
                ids, ends = memo.encode(texts.slice(at, to - at))
                out, begin = [], 0
                for doc_id, end in zip(batch.column(0).slice(at, to - at).to_pylist(), ends.tolist(), strict=True):
                    packer.add(doc_id, np.append(ids[begin:end], np.uint32(end_id)), out)
                    begin = end
                at = to
                yield _rows(out)
            pa.default_memory_pool().release_unused()
        out = []
        packer.pour(out)
        yield _rows(out)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)


_MEMOS: dict[tuple[str, int], WordMemo] = {}


def _memo(path: str, limit: int) -> WordMemo:
    """The worker's memo for a tokenizer; tasks that share a worker share it.

    Tasks keep all cores busy already, and each thread of the tokenizer would hold memory of its own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if (path, limit) not in _MEMOS:
        _MEMOS.clear()
        _MEMOS[path, limit] = WordMemo(path, limit)
    return _MEMOS[path, limit]
