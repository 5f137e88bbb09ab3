"""Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs to them.

Rows are leaves of one binary tree for each group (a language, say). The groups' roots are the leaves
of a last tree, whose root stands for the whole table. Trees are cut into superblocks of
2 ** ``height`` consecutive nodes: on the way up each superblock is reduced to one node, until
every tree has a single one. On the way down a superblock's nodes meet the proof of the superblock
itself, so that proofs are finished where the nodes lie. No task holds more than a superblock, however
large a group is.

A digest is lowercase hex SHA-256 of the concatenated inputs, digests entering as hex text. Two
neighbours become their digest; one left over at the end of a level becomes the digest of itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels of a tree that a task reduces at once by default: 4096 nodes of a superblock become one.
HEIGHT = 12

# A proof has one step for each level: "<" and the neighbour before the node, ">" and the one after it, or nothing.
_PROOF = "tree string, pos long, path array<string>, subroot string, root string"


def row_digest(columns: Iterable[Column]) -> Column:
    """Digest of a row's values: ``-`` for a null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(node: str, path: Iterable[str]) -> str:
    """The root that a node and its proof lead to."""
    for step in path:
        node = digest(step[1:], node) if step[:1] == "<" else digest(node, step[1:])
    return node


def _levels(nodes: list[str], n: int, height: int) -> list[list[str]]:
    """A superblock's levels up to its single node. A tree of ``n`` nodes that fits in one ends at its own root."""
    levels = [nodes]
    for _ in range(min(height, (n - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _steps(levels: list[list[str]], i: int) -> list[str]:
    """Proof of node ``i`` within its superblock."""
    path = []
    for level in levels[:-1]:
        path.append("<" + level[i - 1] if i % 2 else ">" + level[i + 1] if i + 1 < len(level) else "")
        i //= 2
    return path


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``pos``, each node's place in its tree by ``order``, and ``n``, the tree's number of nodes.

    Nodes are sorted once over all tasks. A small table with one row for each task and tree then says
    how many nodes of the tree lie before the task's.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = ranged.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    parts = placed.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"))
    return placed.join(shifts, ["tree", "task"]).withColumn("pos", F.col("row") + F.col("shift")).drop("task", "row", "shift")


def _superblock(height: int) -> Column:
    return F.shiftright("pos", height).alias("block")


def _reduced(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each superblock of ``nodes`` (tree, pos, n, node)."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        n = int(block["n"].iloc[0])
        top = _levels(block["node"].tolist(), n, height)[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "pos": [block["pos"].iloc[0] >> height], "n": [-(-n >> height)], "node": [top]})

    return nodes.select("tree", "pos", "n", "node").groupBy("tree", _superblock(height)).applyInPandas(reduce, "tree string, pos long, n long, node string")


def _raised(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the levels of superblocks above them; each tree has one node in the last."""
    levels = [nodes]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > 1:
        levels.append(_reduced(levels[-1], height).checkpoint())
    return levels


def _proofs(block: pd.DataFrame, outer: pd.DataFrame, height: int) -> tuple[pd.DataFrame, list[list[str]]]:
    """A superblock's nodes in order, each with its proof up to the root of all trees."""
    block, above = block.sort_values("pos"), list(outer["path"].iloc[0])
    levels = _levels(block["node"].tolist(), int(block["n"].iloc[0]), height)
    return block, [_steps(levels, i) + above for i in range(len(block))]


def _lowered(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Proofs of ``nodes`` from those of their superblocks."""

    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, paths = _proofs(block, outer, height)
        return pd.DataFrame({"tree": block["tree"], "pos": block["pos"], "path": paths, "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0]})

    return nodes.groupBy("tree", _superblock(height)).cogroup(above.groupBy("tree", "pos")).applyInPandas(join, _PROOF)


def _roots(tops: DataFrame, height: int) -> DataFrame:
    """Proof of each tree's root: the tree over all of them, in the trees' order."""
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    numbered = _numbered(subroots, "name").checkpoint()
    levels = _raised(numbered, height)
    root = F.col("node").alias("root")
    proofs = levels.pop().select("tree", "pos", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), root)
    while levels:
        proofs = _lowered(levels.pop(), proofs, height)
    named = numbered.join(proofs.select("pos", "path", "root"), "pos")
    return named.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("node").alias("subroot"), "root")


def build(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Proves every leaf, and checks the digests that the same rows have now.

    ``leaves`` has ``id``, ``group`` (text), ``leaf`` and ``current``, the digest of the row as it is at
    present. Returns id, leaf, subroot, root, ``proof_sha256`` (digest of the proof's neighbours, from
    the leaf up), ``folded_root`` (what ``current`` and the proof lead to) and ``verified`` (whether that
    is the root).

    Leaves of a group are ordered by id, then digest; a null id comes first. Groups are ordered by
    their UTF-8 bytes, a null group first. Repeated rows are leaves of their own. An empty table has
    no root and gives no rows.
    """

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        (block, paths), root = _proofs(block, outer, height), outer["root"].iloc[0]
        folded = [fold(node, path) for node, path in zip(block["current"], paths)]
        return pd.DataFrame({
            "id": block["id"], "leaf": block["node"], "subroot": outer["subroot"].iloc[0], "root": root,
            "proof_sha256": [digest(*(step[1:] for step in path)) for path in paths],
            "folded_root": folded, "verified": [found == root for found in folded],
        })

    # A null group is named by the empty text, any other by a sign and its name, which keeps their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit("")).alias("tree")
    levels = _raised(_numbered(leaves.select("id", tree, F.col("leaf").alias("node"), "current").checkpoint(), "id", "node"), height)
    proofs = _roots(levels[-1], height)
    for nodes in reversed(levels[1:-1]):
        proofs = _lowered(nodes, proofs, height)
    # Ids pass through the tasks as text, as pandas would turn whole numbers beside a null into floats.
    blocks = levels[0].withColumn("id", F.col("id").cast("string")).groupBy("tree", _superblock(height))
    columns = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    proved = blocks.cogroup(proofs.groupBy("tree", "pos")).applyInPandas(prove, columns)
    return proved.withColumn("id", F.col("id").cast(leaves.schema["id"].dataType))
