"""Exact Jaccard join of documents on word shingles, and the groups that the links form.

Each distinct set of shingles is a node. Shingles are ordered: rare ones first, then those in
many documents. Two sets that are similar enough share one of the first shingles in this order,
so a set is indexed under its first ones only. Where a set is small and made of frequent
shingles, it's indexed under pairs of them, which far fewer sets share.

Sets found under one signature are candidates. A bitmap of each set, a few bits per
shingle, bounds from below in how many shingles two sets differ, which rules out most false
candidates. The others are verified on their whole sets.
Where few share a signature, all pairs are candidates. Where many do, each is compared with
``HUBS`` of them only. That joins groups of copies at a cost in proportion to their size. After
that, such signatures are looked at again: all pairs that lie in different groups are verified too,
so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected
from tickwise.llm.shingles import chunks, mix, shingle_sets

SHINGLE_WORDS = 5
#: Two sets are linked from this percentage of their union in common.
PERCENT = 75
#: Up to this many sets with one signature are compared in all pairs.
FEW = 8
HUBS = 6
#: A shingle in over one document in so many is frequent; there are at most so many times as many as a document has.
FREQUENT_ONE_IN = 20_000
#: Sets of a large group that are compared with as many others at once.
BLOCK = 2048
#: Least signatures of a set that are kept to tell whether two sets have met under one of them before.
FIRST_SIGNATURES = 16
#: Shingles among which recurring ones are counted at once.
COUNTED = 6_000_000
#: Sets of frequent shingles use pairs up to the second size and single shingles from the first; linked sets share a way.
SINGLE_FROM, PAIRS_UP_TO = 48, 64
#: Up to this many ids of documents whose texts are needed again are sent to all executors; beyond, texts are shuffled.
BROADCAST_IDS = 200_000


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for each set, equal for equal sets; 0 for empty ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes), np.uint64(0)).view(np.int64)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for at, data, edges in chunks(batch.column(1)):
        hashes, bounds = shingle_sets(data, edges, SHINGLE_WORDS)
        yield batch.column(0).slice(at, len(edges) - 1), hashes, bounds


def _bitmap(hashes: np.ndarray) -> bytes:
    """For each remainder of the hashes, whether an odd number of them has it; 2 to 4 bits per hash."""
    bits = max(64, 2 << (len(hashes) - 1).bit_length())
    return np.packbits((np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def _may_link(left: pa.Array, left_sizes: pa.Array, right: pa.Array, right_sizes: pa.Array) -> pa.Array:
    """False where the bitmaps show that two sets differ in too many shingles.

    A shingle that only one set has flips one bit, so sets differ in as many shingles as bits at least.
    """
    answers = []
    for x, n, y, m in zip(left.to_pylist(), left_sizes.to_pylist(), right.to_pylist(), right_sizes.to_pylist(), strict=True):
        a, b = (np.frombuffer(v, np.uint8)[None, :] for v in (x, y))
        while a.shape != b.shape:
            a, b = (a, _halved(b)) if a.shape < b.shape else (_halved(a), b)
        answers.append(bool(np.bitwise_count(a ^ b).sum() <= _most_different(n + m)))
    return pa.array(answers, pa.bool_())


def _halved(bitmaps: np.ndarray) -> np.ndarray:
    """The bitmaps for remainders by half as much: the upper half of the bits comes on top of the lower."""
    half = bitmaps.shape[1] // 2
    return bitmaps[:, :half] ^ bitmaps[:, half:]


def _most_different(sizes: np.ndarray) -> np.ndarray:
    """In how many shingles two linked sets of these sizes in sum can differ."""
    return sizes + 2 * (-PERCENT * sizes // (100 + PERCENT))


def _recurring(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Values that occur more than once in ``parts``, and how often. The list is emptied, so that values are held twice at most."""
    values = np.concatenate([np.zeros(0, np.uint64), *parts])
    parts.clear()
    values.sort()
    as_before = np.zeros(len(values) + 1, bool)
    as_before[1:-1] = values[1:] == values[:-1]
    first, last = np.flatnonzero(~as_before[:-1] & as_before[1:]), np.flatnonzero(as_before[:-1] & ~as_before[1:])
    return values[first], last - first + 1


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``bitmap`` of each document; further rows count shingles that recur in a part of the corpus."""

    names = ["doc_id", "n_shingles", "set_id", "bitmap", "shingle", "n_docs"]

    def recurring(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = _recurring(parts)
        none = pa.nulls(len(values), pa.int64())
        return pa.record_batch([none, none, none, pa.nulls(len(values), pa.binary()), pa.array(values.view(np.int64)), pa.array(counts)], names=names)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        for batch in batches:
            for ids, hashes, bounds in _sets(batch):
                none = pa.nulls(len(ids), pa.int64())
                bitmaps = pa.array([_bitmap(hashes[i:j]) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary())
                yield pa.record_batch([ids, pa.array(np.diff(bounds)), pa.array(_set_ids(hashes, bounds)), bitmaps, none, none], names=names)
                seen.append(hashes)
                if sum(map(len, seen)) >= COUNTED:
                    yield recurring(seen)
        yield recurring(seen)

    schema = "doc_id long, n_shingles long, set_id long, bitmap binary, shingle long, n_docs long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, schema)


def _group(signatures: np.ndarray, sets: np.ndarray, sizes: np.ndarray, many: np.ndarray) -> tuple[tuple, tuple, tuple]:
    """Candidates among sets that share a signature; what to pass on to the next level; members of large groups.

    A first call sees a part of each group. A large part is represented by its hubs: the sets that
    come first in some orders which are the same everywhere. ``many`` marks postings of such hubs.
    """
    order = np.lexsort((sets, signatures))
    signatures, sets, sizes, many = signatures[order], sets[order], sizes[order], many[order]
    new = np.ones(len(sets), bool)
    new[1:] = (signatures[1:] != signatures[:-1]) | (sets[1:] != sets[:-1])
    many = np.logical_or.reduceat(many, np.flatnonzero(new)) if len(sets) else many
    signatures, sets, sizes = signatures[new], sets[new], sizes[new]

    starts = np.flatnonzero(np.concatenate([[True], signatures[1:] != signatures[:-1]])) if len(sets) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(sets)))
    large = (counts > FEW) | (np.logical_or.reduceat(many, starts) if len(sets) else np.zeros(0, bool))
    in_large, hubs = np.repeat(large, counts), np.zeros(len(sets), bool)
    inside = np.flatnonzero(in_large)
    left, right = [], []
    if len(inside):
        begins = np.concatenate([[0], np.cumsum(counts[large])[:-1]])
        for k in range(HUBS):
            place = mix(sets[inside].view(np.uint64) + np.uint64(k))
            hub = inside[place == np.repeat(np.minimum.reduceat(place, begins), counts[large])]
            hubs[hub] = True
            left.append(np.repeat(hub, counts[large]))
            right.append(inside)
    for step in range(1, FEW):
        i = np.flatnonzero(~in_large[: max(0, len(sets) - step)])
        i = i[signatures[i] == signatures[i + step]]
        left.append(i)
        right.append(i + step)
    a, b = np.concatenate([x.astype(np.int64) for x in left]), np.concatenate([x.astype(np.int64) for x in right])
    fit = (a != b) & (100 * np.minimum(sizes[a], sizes[b]) >= PERCENT * np.maximum(sizes[a], sizes[b]))
    a, b = a[fit], b[fit]
    a, b = np.minimum(sets[a], sets[b]), np.maximum(sets[a], sets[b])
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    pairs = a[new], b[new]

    passed = ~in_large | hubs
    return (pairs[0], pairs[1]), (signatures[passed], sets[passed], sizes[passed], in_large[passed]), (signatures[in_large], sets[in_large], sizes[in_large])


_POSTINGS = "signature long, a long, b long, size int, kind int"
_POSTING, _HUB, _CANDIDATE, _MEMBER = range(4)


def _rows(pairs: tuple, passed: tuple, members: tuple) -> pa.RecordBatch:
    n = len(pairs[0]), len(passed[0]), len(members[0])
    signature = np.concatenate([np.zeros(n[0], np.int64), passed[0], members[0]])
    a, b = np.concatenate([pairs[0], passed[1], members[1]]), np.concatenate([pairs[1], np.zeros(n[1] + n[2], np.int64)])
    size = np.concatenate([np.zeros(n[0], np.int32), passed[2].astype(np.int32), members[2].astype(np.int32)])
    kind = np.concatenate([np.full(n[0], _CANDIDATE), np.where(passed[3], _HUB, _POSTING), np.full(n[2], _MEMBER)]).astype(np.int32)
    return pa.record_batch([pa.array(x) for x in (signature, a, b, size, kind)], names=["signature", "a", "b", "size", "kind"])


def _signatures(hashes: np.ndarray, bounds: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set and the number of the set in the batch."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    common = np.zeros(len(hashes), bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes
    order = np.argsort(2 * owner + common, kind="stable")
    hashes, common = hashes[order], common[order]
    # As many shingles may be missing from the other set; one more is sure to hold a common one.
    missing = sizes - (PERCENT * sizes + 99) // 100
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)
    prefix = place <= np.repeat(missing, sizes)
    single = prefix & (~common | np.repeat(sizes >= SINGLE_FROM, sizes))
    found, owners = [hashes[single].view(np.int64)], [owner[single]]

    rare = np.concatenate([[0], np.cumsum(~common)])
    rare = rare[bounds[1:]] - rare[bounds[:-1]]
    for d in np.flatnonzero((sizes > 1) & (sizes <= PAIRS_UP_TO) & (rare <= missing)):
        first = hashes[bounds[d] + rare[d] : bounds[d + 1]][: missing[d] - rare[d] + 2]
        i, j = np.triu_indices(len(first), 1)
        found.append(mix(mix(first[i]) + first[j]).view(np.int64))
        owners.append(np.full(len(i), d))
    return np.concatenate(found), np.concatenate(owners)


def _index(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Candidates and members of large groups, from the signatures of all documents."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, bounds in _sets(batch):
                signatures, owner = _signatures(hashes, bounds, frequent)
                ids, sizes = _set_ids(hashes, bounds), np.diff(bounds)
                yield _rows(*_group(signatures, ids[owner], sizes[owner], np.zeros(len(owner), bool)))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not parts:
            return
        signature, a, b, size, kind = (np.concatenate(x) for x in zip(*parts, strict=True))
        found = (kind == _CANDIDATE) | (kind == _MEMBER)
        names = ["signature", "a", "b", "size", "kind"]
        yield pa.record_batch([pa.array(x[found]) for x in (signature, a, b, size, kind)], names=names)
        pairs, passed, members = _group(signature[~found], a[~found], size[~found], kind[~found] == _HUB)
        yield _rows(pairs, tuple(x[:0] for x in passed), members)

    postings = docs.select("doc_id", "text").mapInArrow(indexed, _POSTINGS)
    # Candidates and members carry no common signature here, so they are spread by their sets.
    key = F.when(F.col("kind") <= _HUB, F.col("signature")).otherwise(F.xxhash64("a", "b"))
    return postings.repartition(key).mapInArrow(grouped, _POSTINGS)


def _packed_sets(docs: DataFrame) -> DataFrame:
    """``set_id`` and the set's shingles as 6 bytes each, sorted."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, bounds in _sets(batch):
                data = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                sets = [data[6 * i : 6 * j] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.record_batch([pa.array(_set_ids(hashes, bounds)), pa.array(sets, pa.binary())], names=["set_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(packed, "set_id long, shingles binary")


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    def numbers(data: bytes) -> np.ndarray:
        wide = np.zeros((len(data) // 6, 8), np.uint8)
        wide[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
        return wide.reshape(-1).view(">u8").astype(np.uint64)

    linked = []
    for x, y in zip(left, right, strict=True):
        a, b = numbers(x.as_py()), numbers(y.as_py())
        common = len(np.intersect1d(a, b, assume_unique=True))
        linked.append(100 * common >= PERCENT * (len(a) + len(b) - common))
    return pa.array(linked, pa.bool_())


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough; ``sets``: size, bitmap and a document for each set."""
    side = lambda end: sets.select(F.col("set_id").alias(end), F.struct("bitmap", "n_shingles").alias(f"of_{end}"))
    may_link = F.arrow_udf(_may_link, "boolean")("of_a.bitmap", "of_a.n_shingles", "of_b.bitmap", "of_b.n_shingles")
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(may_link).select("a", "b").checkpoint()

    ends = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    held = ends.join(sets, "set_id").select(F.struct("doc_id").alias("held")).distinct().checkpoint()
    if held.count() <= BROADCAST_IDS:
        held = F.broadcast(held)
    texts = docs.join(held, docs["doc_id"].eqNullSafe(F.col("held.doc_id"))).select("doc_id", "text")
    packed = _packed_sets(texts).dropDuplicates(["set_id"])
    with_left = pairs.join(packed.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
    with_both = with_left.join(packed.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
    return with_both.where(F.arrow_udf(_similar, "boolean")("left", "right")).select("a", "b").checkpoint()


def _earlier(table: pa.Table) -> tuple[np.ndarray, int]:
    """For each set its ``firsts`` below the table's signature, in a row filled up with that signature; and the signature."""
    signature = table.column("signature")[0].as_py()
    lengths = pc.list_value_length(table.column("firsts")).to_numpy().astype(np.int64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    earlier = np.full((len(lengths), FIRST_SIGNATURES), signature)
    earlier[np.repeat(np.arange(len(lengths)), lengths), place] = pc.list_flatten(table.column("firsts")).to_numpy()
    return np.minimum(earlier, signature), signature


def _compared(table: pa.Table) -> pa.Table:
    """Pairs of sets in different groups that may be linked, among two blocks of sets with one signature.

    Pairs that have an earlier signature in common are left to that one.
    """
    earlier, signature = _earlier(table)
    own, root, size = (table.column(c).to_numpy() for c in ("a", "root", "size"))
    first = table.column("block").to_numpy() == table.column("low").to_numpy()
    second = table.column("block").to_numpy() == table.column("high").to_numpy()
    bitmaps, widths = table.column("bitmap"), np.array([len(x.as_py()) for x in table.column("bitmap")])
    pairs = [np.zeros((2, 0), np.int64)]
    for width in np.unique(widths):
        narrow = np.flatnonzero(widths == width)
        matrix = {w: np.frombuffer(b"".join(bitmaps.take(pa.array(np.flatnonzero(widths == w))).to_pylist()), np.uint8).reshape(-1, w) for w in (width, 2 * width)}
        wide = np.concatenate([narrow, np.flatnonzero(widths == 2 * width)])
        against = np.concatenate([matrix[width], _halved(matrix[2 * width])])
        names, counts = np.unique(root[wide], return_counts=True)
        largest = names[counts.argmax()]
        # Pairs within the largest group need no look, and one side of the others always lies outside of it.
        for i, j, lines in ((narrow, wide, matrix[width]), (np.flatnonzero(widths == 2 * width), narrow, _halved(matrix[2 * width]))):
            others = against[: len(j)]
            for k in np.flatnonzero(root[i] != largest):
                x = i[k]
                fits = np.bitwise_count(others ^ lines[k]).sum(axis=1) <= _most_different(size[j].astype(np.int64) + size[x])
                fits &= (root[j] != root[x]) & ((first[x] & second[j]) | (second[x] & first[j]))
                fitting = j[fits]
                met = np.isin(earlier[fitting], earlier[x][earlier[x] != signature]).any(axis=1)
                y = own[fitting[~met]]
                pairs.append(np.stack([np.minimum(y, own[x]), np.maximum(y, own[x])]))
    a, b = np.concatenate(pairs, axis=1)
    return pa.table({"a": a, "b": b})


def _across(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets under one signature that lie in different groups and may be linked.

    A signature's sets are dealt into blocks of about ``BLOCK`` and compared block by block.
    """
    placed = members.join(groups, F.col("a") == F.col("node"), "left").select("signature", "a", "size", F.coalesce("root", "a").alias("root"))
    split = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
    split = split.where(F.col("low") < F.col("high")).select("signature", F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks"))
    dealt = placed.join(split, "signature").withColumn("block", F.pmod(F.xxhash64("a"), F.col("n_blocks")).cast("int"))
    firsts = dealt.groupBy("a").agg(F.slice(F.sort_array(F.collect_list("signature")), 1, FIRST_SIGNATURES).alias("firsts"))
    dealt = dealt.join(sets.select(F.col("set_id").alias("a"), "bitmap"), "a").join(firsts, "a")
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    met = met.select("signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "a", "root", "size", "bitmap", "firsts")
    return met.groupBy("signature", "low", "high").applyInArrow(_compared, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document (doc_id, text).

    A document's set holds its distinct runs of five words, or all its words if it has fewer.
    Two documents are linked when their sets have 75 % or more of their union in common.
    ``component_id`` is the least doc_id that links lead to. Documents without words are linked
    with nothing. Rows with a repeated doc_id are documents of their own with the same number;
    a null doc_id takes part and never names a group, unless it's alone in it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = describe(docs).checkpoint()
    rows = described.where(F.col("n_shingles").isNotNull()).drop("shingle", "n_docs")
    counts = described.where(F.col("shingle").isNotNull()).groupBy("shingle").agg(F.sum("n_docs").alias("n_docs"))
    frequent = counts.where(F.col("n_docs") > max(FEW, rows.count() / FREQUENT_ONE_IN)).select("shingle").toPandas()["shingle"]
    found = _index(docs, np.sort(frequent.to_numpy(np.int64).view(np.uint64))).checkpoint()

    candidates = found.where(F.col("kind") == _CANDIDATE).select("a", "b").distinct().checkpoint()
    one = (F.first(c).alias(c) for c in ("n_shingles", "bitmap"))
    sets = rows.where(F.col("n_shingles") > 0).groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *one)
    links = _verified(candidates, docs, sets)
    groups = connected(links)
    members = found.where(F.col("kind") == _MEMBER).select("signature", "a", "size").distinct()
    across = _across(members, groups, sets).join(candidates, ["a", "b"], "left_anti").checkpoint()
    if not across.isEmpty():
        groups = connected(links.unionByName(_verified(across, docs, sets)))

    placed = rows.join(groups, F.col("set_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    least = placed.where(F.col("n_shingles") > 0).groupBy("root").agg(F.min("doc_id").alias("component_id"))
    empty = placed.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.where(F.col("n_shingles") > 0).join(least, "root").select("doc_id", "n_shingles", "component_id").unionByName(empty)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group left: the one with the least doc_id, once."""
    groups = near_duplicate_groups(docs).checkpoint()
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where(F.col("n_shingles") > 0).groupBy("doc_id").count().where(F.col("count") > 1)
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
