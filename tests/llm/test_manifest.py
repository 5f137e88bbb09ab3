"""The manifest's digests and proofs against a plain tree over small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tickwise.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """The root, and for each leaf its neighbours with their side."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(places):
            if i ^ 1 < len(nodes):
                paths[leaf].append((i & 1, nodes[i ^ 1]))
            places[leaf] = i // 2
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> dict:
    """(id, leaf) to (subroot, root, digest of the proof)."""
    groups: dict = {}
    for i, group, leaf in rows:
        groups.setdefault(group, []).append((i is not None, i, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names])
    found = {}
    for g, above in zip(names, upper):
        for (_, i, leaf), path in zip(sorted(groups[g]), trees[g][1]):
            found.setdefault((i, leaf), set()).add((trees[g][0], root, h(*(node for _, node in path + above))))
    return found


@pytest.mark.parametrize("height", [2, 12])
def test_proofs_match_a_plain_tree(spark, height):
    rows = [(i * 7 % 101, "en", h(str(i))) for i in range(101)] + [(i, "de", h("d", str(i))) for i in range(6)]
    rows += [(2**60 + 1, None, h("a")), (None, None, h("b")), (5, "", h("c")), (5, "é", h("e")), (5, "z", h("f")), (5, "z", h("f"))]
    table = spark.createDataFrame(rows, "id long, group string, leaf string").repartition(5)
    changed = F.col("id") % 10 == 3
    found = manifest.build(table.withColumn("current", F.when(changed, F.sha2("leaf", 256)).otherwise(F.col("leaf"))), height).collect()
    want = plain_manifest(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["proof_sha256"]) in want[r["id"], r["leaf"]]
        assert r["verified"] == (r["folded_root"] == r["root"]) == (r["id"] is None or r["id"] % 10 != 3)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "en", "a", "a")], "id long, group string, leaf string, current string")
    assert manifest.build(one).collect() == [(1, "a", "a", "a", h(), "a", True)]
    assert manifest.build(one.where("id > 1")).count() == 0


def test_row_digest_tells_nulls_and_neighbours_apart(spark):
    rows = [("ab", "c", None), ("a", "bc", None), ("-", None, 1), (None, "-", 1), ("", "é", 12)]
    found = spark.createDataFrame(rows, "a string, b string, c long").select(manifest.row_digest([F.col("a"), F.col("b"), F.col("c")])).collect()
    texts = ["2:ab1:c-", "1:a2:bc-", "1:--1:1", "-1:-1:1", "0:2:é2:12"]
    assert [r[0] for r in found] == [h(t) for t in texts]
