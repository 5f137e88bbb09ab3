"""Hashes of word shingles and byte spans for many texts at once.

Texts lie one after another in one array of bytes. Prefix sums of a polynomial give the hash
of any span by one subtraction, so words and shingles of a whole batch are hashed without a
loop over documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits; a bijection."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 1 << 64))])
    return powers[:n]


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def grow(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, 2 * n), _powers(pow(_BASE, -1, 1 << 64), 2 * n)


class SpanHashes:
    """Hashes of any spans of an array of bytes; equal spans have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray) -> None:
        _Powers.grow(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * _Powers.up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _Powers.down[starts])


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in parts of about a megabyte: the first one's number, all bytes, and where each text begins and ends.

    A null text is empty. A longer text is a part of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, side="right")) - 1)
        yield at, np.frombuffer(b"".join(texts.slice(at, to - at).to_pylist()), np.uint8), ends[at : to + 1] - ends[at]
        at = to


def shingle_sets(data: np.ndarray, edges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after another; and where each text's begin and end.

    Words are runs of bytes other than space and \\t to \\r, with A-Z lowered. A text with fewer
    than ``size`` words has one shingle of them all, or none without a word.
    """
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    # A word starts where the byte before is blank or belongs to another text.
    first = np.zeros(len(data) + 1, bool)
    first[edges] = True
    before, after = np.concatenate([[False], word[:-1]]) if len(word) else word, np.concatenate([word[1:], [False]]) if len(word) else word
    starts = np.flatnonzero(word & (~before | first[:-1]))
    ends = np.flatnonzero(word & (~after | first[1:])) + 1
    hashes = SpanHashes(data).of(starts, ends)
    bounds = np.searchsorted(starts, edges)
    counts = np.diff(bounds)

    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    places = np.arange(len(owner)) - np.repeat(np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))[:-1]]) - bounds[:-1], np.maximum(counts - size + 1, 0))
    joined = np.zeros(len(places), np.uint64)
    for k in range(size):
        joined = mix(joined + hashes[places + k])
    short = np.flatnonzero((counts > 0) & (counts < size))
    alone = np.array([_joined(hashes[bounds[d] : bounds[d + 1]]) for d in short], np.uint64)
    owner, joined = np.concatenate([owner, short]), np.concatenate([joined, alone])

    if len(short):
        order = np.argsort(owner, kind="stable")
        owner, joined = owner[order], joined[order]
    ends = np.searchsorted(owner, np.arange(len(counts) + 1))
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        joined[begin:end].sort()
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (joined[1:] != joined[:-1])
    return joined[new], np.concatenate([[0], np.cumsum(new)])[ends]


def _joined(hashes: np.ndarray) -> int:
    total = np.array([len(hashes)], np.uint64)
    for h in hashes:
        total = mix(total + h)
    return int(total[0])
