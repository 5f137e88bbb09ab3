"""Transcripts of small reply trees. All messages are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickwise.llm import chat


def plain_paths(replies: list[tuple], most: int) -> dict:
    """(tree, path) to its ids, by walking up from every last message."""
    parents = {(t, i): p for t, i, p, _ in replies}
    scores = {(t, i): s for t, i, _, s in replies}
    inner = {(t, p) for t, _, p, _ in replies}
    ranked: dict = {}
    for t, i in parents:
        if (t, i) in inner:
            continue
        ids, at = [], i
        while (t, at) in parents:
            ids.append(at)
            at = parents[t, at]
        ranked.setdefault(t, []).append((-sum(scores[t, k] for k in ids) / len(ids), i, ids[::-1]))
    return {(t, rank): ids for t, found in ranked.items() for rank, (_, _, ids) in enumerate(sorted(found)[:most], 1)}


def test_best_paths_match_walks(spark):
    rng, replies = random.Random(5), []
    for tree in range(12):
        for i in range(rng.randint(1, 40)):
            parent = None if i == 0 else 999 if rng.random() < 0.05 else rng.randint(max(0, i - 1 - tree % 4), i - 1)
            replies.append((tree, i, parent, float(rng.randint(0, 3))))
    replies += [(50, i, i - 1 if i else None, 0.0) for i in range(70)]
    table = spark.createDataFrame(replies, "tree long, id long, parent long, score double")
    circle = spark.createDataFrame([(60, 1, 2, 9.0), (60, 2, 1, 9.0), (60, 3, 2, 9.0), (60, 4, None, 0.0)], table.schema)
    found: dict = {}
    for r in sorted(chat.best_paths(table.unionByName(circle).repartition(4), most=3).collect(), key=lambda r: -r["above"]):
        found.setdefault((r["tree"], r["path"]), []).append(r["id"])
    assert found == plain_paths(replies, 3) | {(60, 1): [4]}
    assert chat.best_paths(table.where("id < 0")).count() == 0


def test_transcripts_give_back_every_turn(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nno", "<\\|", "<\\\\|im_end|>\\", "a<", "|>", "", None, "é\n\n", "<<|<|", "x" * 5000]
    rows = [(i % 3, i, ("user", "assistant", None, "odd\\n\nrole<|")[i % 4], text) for i, text in enumerate(texts * 3)]
    rows += [(7, 1, "assistant", "same"), (7, 1, "assistant", "same"), (None, 1, "assistant", "no tree")]
    messages = spark.createDataFrame(rows, "tree long, id long, role string, text string")
    written = chat.write(messages, chat.best_paths(chat.in_order(messages)))
    read = written.select("tree", "formatted", chat.turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("spans")).alias("learned"))
    found = {r["tree"]: r for r in read.collect()}
    assert found.keys() == {r[0] for r in rows}
    for tree, r in found.items():
        want = [(role or "", text or "") for t, i, role, text in sorted(rows, key=lambda r: r[1]) if t == tree]
        assert [tuple(t) for t in r["turns"]] == want
        assert r["learned"] == "".join(text for role, text in want if role == "assistant")
        assert r["formatted"].count("<|im_end|>") == len(want)
