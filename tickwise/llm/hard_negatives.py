"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Scores are exact inner products of whole-number vectors, found by table lookups. For every eight
dimensions an anchor has a table of the sums of each subset of its components. A candidate's components
are stored by bits: one byte says which of the eight have a given bit set. The byte finds the subset's
sum in the table, and sums of higher bits are shifted and added. Tables serve many candidates at once.

All anchors meet all candidates in blocks. Candidates are spread by a hash of their id, so a common
label or vector fills no single task, and anchors travel to each block. Only the few best rows of a block
go on. Positives are sought among rows of the anchor's label first; their scores then bound the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block. They bound what one task holds; a block of each meets in a task.
CANDIDATES, ANCHORS = 65_536, 16_384
#: Components from here on don't fit the sums; rows with one take no part.
TOO_LARGE = 2.0**26
# Anchors and candidates scored in one go, small enough for a processor's cache.
_TILE = 64, 2_048

_POSITIVE = "anchor_id long, positive_id long, positive_score long"
_NEGATIVE = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` for each component; NULL if one is missing, not finite or too large."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < TOO_LARGE, F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda x: F.floor(x).cast("long")))


def pack_bits(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Bytes (row, bit, group) of ``vectors``, whose dimensions are a multiple of 8. The last bit is the sign."""
    planes = [np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits)]
    return np.stack(planes, axis=1)


def unpack_bits(planes: np.ndarray) -> np.ndarray:
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("rbd,b->rd", np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64), weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (group, byte, anchor): the sum of the anchor's components that the byte's bits name."""
    rows, width = anchors.shape
    tables = np.zeros((width // 8, 256, rows), anchors.dtype)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + anchors[:, bit::8].T[:, None, :]
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (candidate, anchor), from the sign bit down."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    for bit in reversed(range(planes.shape[1])):
        total += total
        for group, table in enumerate(tables):
            total += table[planes[:, bit, group]]
        if bit == planes.shape[1] - 1:
            np.negative(total, out=total)
    return total


def _planes(column: pd.Series, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), bits, -1)


def _score_rows(candidates: pd.DataFrame, anchors: pd.DataFrame, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place and its scores with all candidates."""
    if candidates.empty or anchors.empty:
        return
    planes, vectors = _planes(candidates["planes"], bits), unpack_bits(_planes(anchors["planes"], bits))
    if vectors.shape[1] << 2 * bits < 1 << 31:
        vectors = vectors.astype(np.int32)
    for first in range(0, len(anchors), _TILE[0]):
        tables = subset_sums(vectors[first : first + _TILE[0]])
        found = np.empty((tables.shape[2], len(planes)), tables.dtype)
        for row in range(0, len(planes), _TILE[1]):
            found[:, row : row + _TILE[1]] = scores(tables, planes[row : row + _TILE[1]]).T
        yield from enumerate(found, first)


def _best_positives(candidates: pd.DataFrame, anchors: pd.DataFrame, bits: int, most: int) -> pd.DataFrame:
    """Per anchor, up to ``most`` other candidates with the highest scores."""
    candidates, rows = candidates.sort_values("id", ignore_index=True), []
    ids, names = candidates["id"].to_numpy(), anchors["id"].to_numpy()
    for anchor, row in _score_rows(candidates, anchors, bits):
        least = np.iinfo(row.dtype).min
        row[ids == names[anchor]] = least
        for _ in range(min(most, len(row))):
            best = row.argmax()
            if row[best] == least:
                break
            rows.append((names[anchor], ids[best], int(row[best])))
            row[best] = least
    return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score"])


def _best_negatives(candidates: pd.DataFrame, anchors: pd.DataFrame, bits: int, most: int, band: tuple[int, int]) -> pd.DataFrame:
    """Per anchor and positive, up to ``most`` candidates of other labels with the highest scores within the band."""
    candidates, rows = candidates.sort_values("id", ignore_index=True), []
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    for anchor, row in _score_rows(candidates, anchors, bits):
        own = anchors.iloc[anchor]
        bounds = [(-(-band[0] * int(p) // 100), band[1] * int(p) // 100) for p in own["positive_scores"]]
        near = np.flatnonzero(row >= min(low for low, _ in bounds))
        near = near[labels[near] != own["label"]]
        near = near[np.argsort(-row[near], kind="stable")]
        falling = -row[near].astype(np.int64)
        for positive, score, (low, high) in zip(own["positive_ids"], own["positive_scores"], bounds):
            first = np.searchsorted(falling, -high)
            for place in near[first : first + most]:
                if row[place] >= low:
                    rows.append((own["id"], positive, ids[place], score, int(row[place])))
    return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _packed(items: DataFrame, width: int, bits: int) -> DataFrame:
    """``items`` with their vectors as bytes, one row for each id."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = np.zeros((len(frame), width), np.int64)
            for row, vector in enumerate(frame.pop("vector")):
                vectors[row, : len(vector)] = vector
            yield frame.assign(planes=[planes.tobytes() for planes in pack_bits(vectors, bits)])

    packed = items.mapInPandas(pack, "id long, label long, anchor boolean, planes binary")
    return packed.groupBy("id").agg(F.min(F.struct("label", "planes", "anchor")).alias("item")).select("id", "item.*")


def _first(rows: DataFrame, most: int, group: list[str], score: str, tie: str) -> DataFrame:
    """The ``most`` rows of each group with the highest scores, ranked from 1; ties go by the smaller id."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), tie)))
    return ranked.where(F.col("rank") <= most)


def mine(items: DataFrame, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of every anchor and each of its nearest ``positives``.

    ``items`` has id, label, vector (whole numbers, see :func:`whole_numbers`) and ``anchor``, whether the row is
    an anchor. A positive is another row of the anchor's label. For each one, the ``negatives`` rows of other
    labels with the highest scores between ``band`` percent of the positive's score are returned: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score. Ties go by the smaller id.

    Rows without an id, label or vector take no part. Of rows that share an id one counts, the least by
    label and vector. Shorter vectors are filled up with zeros. An anchor without positives, or a positive
    without negatives in the band, gives no rows, and neither does an empty table.
    """
    known = items.select("id", F.col("label").cast("long"), "vector", F.coalesce("anchor", F.lit(False)).alias("anchor")).dropna()
    sizes = known.agg(
        F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    ).first()
    count, n_anchors, width = sizes[0], sizes[1], max(8, -(-(sizes[2] or 0) // 8) * 8)
    bits = 1 + max(1, (sizes[4] or 0).bit_length(), (-1 - (sizes[3] or 0)).bit_length())
    blocks, anchor_blocks = max(1, -(-count // CANDIDATES)), max(1, -(-n_anchors // ANCHORS))

    packed = _packed(known, width, bits).checkpoint()
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("b")
    candidates = packed.select("id", "label", "planes", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("a"), everywhere)
    renamed = [F.col(c).alias(c) for c in ("id", "label", "planes")]  # Spark tells the two sides apart by this
    anchors = packed.where("anchor").select(*renamed, F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int").alias("b"))
    spread = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("a")

    near = candidates.groupBy("label", "a", "b").cogroup(anchors.select("*", spread).groupBy("label", "a", "b"))
    found = near.applyInPandas(lambda c, a: _best_positives(c, a, bits, positives), _POSITIVE)
    best = _first(found, positives, ["anchor_id"], "positive_score", "positive_id")
    listed = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    aimed = anchors.join(listed, "id").select("*", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores"))

    far = candidates.groupBy("a", "b").cogroup(aimed.drop("p").select("*", spread).groupBy("a", "b"))
    hard = far.applyInPandas(lambda c, a: _best_negatives(c, a, bits, negatives, band), _NEGATIVE)
    ranked = _first(hard, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
