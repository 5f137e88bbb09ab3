"""All stages of the corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, stripped string, __keys int"
LICENSE = "All rights in this made-up notice belong to nobody in particular."


def _texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    good = [" ".join(f"{('en', 'de')[k % 2]}word{x}" for x in rng.integers(0, 300, 120)) for k in range(30)]
    bad = ["buy now $$$ " * 40 + str(k) for k in range(20)]
    return [f"{text}\n{LICENSE}" for text in good] + [f"{good[0]} again\n{LICENSE}"] + bad + ["", None]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer's file")
@pytest.mark.parametrize("empty", [False, True])
def test_stages_run_one_after_another(spark, scratch, empty):
    folder, texts = tempfile.mkdtemp(dir=scratch), [] if empty else _texts()
    rows = [(k, text, ("en", "de")[k % 2], "web", len(text or ""), "a", 1) for k, text in enumerate(texts)]
    labels = [(k, int(k <= 30), 0) for k in range(min(len(texts), 51))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{number}")
        after = spark.read.parquet(f"{folder}/stage-{number}")
        if name != "packing":
            assert after.columns == docs.columns
        docs, left[name] = after, after.collect()
    if empty:
        assert not any(left.values())
        return
    good = {r["doc_id"] for r in left["quality classifier"]}
    assert set(range(31)) <= good and not good & set(range(31, 51))
    assert [r["doc_id"] for r in left["line dedup"] if LICENSE in (r["text"] or "")] == [30]
    assert {r["doc_id"] for r in left["near duplicates"]} == good - {30}
    assert {r["doc_id"] for r in left["mixing"]} == good - {30}
    assert {r["doc_id"] for r in left["packing"]} == good - {30}
    assert sum(r["length"] for r in left["packing"]) == sum(r["doc_tokens"] for r in left["packing"] if r["start"] == 0)
