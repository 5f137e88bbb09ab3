"""Quality score of a text from how well it compresses next to good and bad examples.

Two zstandard dictionaries hold labelled text: one of good documents, one of bad
ones. A text is compressed whole with each. The difference of the two sizes,
normalised by their sum, says which examples it resembles; a logistic fit on other
labelled rows turns it, with the compression ratio and the length, into a
probability that the text is good.

The dictionaries and the fit come from a bounded sample of labelled rows
(``fit_rows`` rows at most, however large the corpus). Scoring is one pass over the
documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import labelled_texts

DICTIONARY_BYTES = 1 << 18
#: A text enters a dictionary in pieces of at least so many bytes.
PIECE_BYTES = 80
LEVEL = 6
FIT_ROWS = 6000
#: A text scores as good from this probability on.
GOOD_FROM = 0.7


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries' raw contents and the weights of the logistic fit."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


class _Sizes:
    """Compressed sizes of texts beside the good and the bad examples."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self._compressors = []
        for content in (good, bad):
            if len(content) < 8:  # zstandard takes no shorter dictionary
                self._compressors.append(zstandard.ZstdCompressor(level=LEVEL))
                continue
            examples = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            examples.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=examples))

    def features(self, texts: list[bytes]) -> np.ndarray:
        good, bad = (np.array([len(c.compress(t)) for t in texts], dtype=float) for c in self._compressors)
        length = np.array([len(t) + 1 for t in texts], dtype=float)
        difference, ratio, size = 10 * (good - bad) / (good + bad), 5 * good / length, np.log(length)
        return np.stack(
            [np.ones(len(texts)), difference, ratio, size, ratio**2, size**2, difference * ratio, difference * size, ratio * size],
            axis=1,
        )


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Newton's method for ridge-penalised logistic regression."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curvature = (features * (p * (1 - p) + 1e-6)[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(curvature, features.T @ (p - labels) + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _examples(texts: list[bytes]) -> bytes:
    """A dictionary's content: an equal share for every text, in pieces from its start to its end.

    What short texts leave of their share goes to the longer ones.
    """
    pieces, left = {}, DICTIONARY_BYTES
    for done, k in enumerate(sorted(range(len(texts)), key=lambda k: len(texts[k]))):
        text, share = texts[k], max(left // (len(texts) - done) - 1, 0)
        if len(text) > share:
            n = max(share // PIECE_BYTES, 1)
            size = (share - n + 1) // n
            starts = [(len(text) - size) * i // max(n - 1, 1) for i in range(n)]
            text = b"\n".join(text[start : start + size] for start in starts)
        pieces[k] = text
        left -= len(text) + 1
    return b"\n".join(pieces[k] for k in range(len(texts)))


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> CompressionModel:
    """Fit the model on the documents (doc_id, text) that ``labels`` (doc_id, quality: 1 good, 0 bad) covers.

    Half of the sampled rows fill the dictionaries with pieces from all their parts, the others
    fit the weights with their whole texts. Rows without an id, text or label aren't
    used. With under two rows of either label, every text scores the share of good rows
    (one half without any).
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    taken, counts = labelled_texts(docs, known, fit_rows // 2)
    bad, good = taken.get("0", []), taken.get("1", [])
    if len(bad) < 2 or len(good) < 2:
        share = (len(good) + 1) / (len(good) + len(bad) + 2)
        return CompressionModel(b"", b"", (float(np.log(share / (1 - share))),) + (0.0,) * 8)

    good_examples, bad_examples = (_examples(texts[::2]) for texts in (good, bad))
    sizes = _Sizes(good_examples, bad_examples)
    rest_good, rest_bad = good[1::2], bad[1::2]
    is_good = np.array([1.0] * len(rest_good) + [0.0] * len(rest_bad))
    weights = _logistic(sizes.features(rest_good + rest_bad), is_good)
    weights[0] += np.log(counts["1"] / counts["0"] * len(rest_bad) / len(rest_good))  # the sample's shares aren't the corpus's
    return CompressionModel(good_examples, bad_examples, tuple(map(float, weights)))


def score(model: CompressionModel) -> Callable[[Column], Column]:
    """A column function: text -> probability that it is good; a null or empty text gets a score too."""
    weights = np.array(model.weights)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = _Sizes(model.good, model.bad)
        for texts in batches:
            margins = [np.zeros(0)]
            for start in range(0, len(texts), 1000):
                part = texts.slice(start, 1000).cast(pa.large_binary()).to_pylist()
                margins.append(sizes.features([t or b"" for t in part]) @ weights)
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(margins), -30, 30))))

    return scored
