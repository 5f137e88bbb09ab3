"""Corpus jobs that score, group, mix and pack documents, against plain versions on small made-up rows."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import components, mixing, near_duplicates, packing, quality

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def test_recurring_values_are_counted_in_little_memory():
    parts = [np.random.default_rng(k).integers(0, 3_000_000, 500_000, dtype=np.uint64) for k in range(4)]
    want, counts = np.unique(np.concatenate(parts), return_counts=True)
    size = sum(p.nbytes for p in parts)
    tracemalloc.start()
    values, found = near_duplicates._recurring(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(values, want[counts > 1]) and np.array_equal(found, counts[counts > 1])
    assert peak < 2 * size and not parts


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = np.random.default_rng(3), [(1000, None), (1001, ""), (1002, "one two"), (1003, "ONE\ttwo"), (1004, "one two three")]
    passage = words(99, 40)
    for group in range(12):  # copies with more and more edits, some of them too many
        base = words(group, int(rng.integers(20, 200))) + (passage if group % 2 else [])
        for copy in range(int(rng.integers(1, 30))):
            text = list(base)
            for place in rng.integers(0, len(text), copy % 9):
                text[place] = f"edit{rng.integers(1 << 30)}"
            rows.append((len(rows), " ".join(text)))
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    found = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), least[i]) for i, s in sets.items()}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(1, 50))
    docs = frame(spark, [(5, text), (3, text), (3, text), (9, "other words"), (10, None)]).withColumn("root", F.lit(1))
    assert sorted(map(tuple, near_duplicates.drop_near_duplicates(docs).select("doc_id", "root").collect())) == [(3, 1), (9, 1), (10, 1)]
    assert near_duplicates.near_duplicate_groups(frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(99, 98)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.connected(edges).collect()}
    assert found == {k: 0 for k in range(61)} | {98: 98, 99: 98}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer's file")
def test_remembered_words_give_the_tokenizers_ids():
    tokenizer, rng = Tokenizer.from_file(TOKENIZER), np.random.default_rng(8)
    signs = [*"abIiKzZ09 \n\t.,:-'’!?|<>_()ßÉéñÑØœ", "İ", "ı", "Σ", "ς", "e\u0301", "ﬁ", "中", "文", "й", "Й", "ا", "한", "😀", "\u00a0", "\u200b", "K", "Å", "ǅ", "½", "the", "The ", "TARİHİ: "]
    texts = ["İ- x", "gelİ.", "TARİHİ: 5", ""] + ["".join(rng.choice(signs, rng.integers(1, 30))) for _ in range(4000)]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    ids, ends = packing.WordMemo(TOKENIZER).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == want
    memo = packing.WordMemo(TOKENIZER)
    assert [memo.encode(pa.array([t]))[0].tolist() for t in texts[:500]] == want[:500]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer's file")
def test_few_new_words_are_tokenised_at_once():
    memo, sizes = packing.WordMemo(TOKENIZER), []

    class Counting:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return Tokenizer.from_file(TOKENIZER).encode_batch_fast(words, **options)

    memo._tokenizer = Counting()
    memo.encode(pa.array([" ".join(f"w{k}" for k in range(5000))]))
    assert sum(sizes) == 5000 and max(sizes) <= 2000


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer's file")
def test_packed_pieces_restore_every_document(spark):
    rows = [(k, " ".join(words(k, 37 * k % 900)) + "! It's <|endoftext|> DÉJÀ vu, J̌...") for k in range(40)]
    rows += [(100, None), (101, ""), (102, " ".join(words(0, 5000))), (7, "again"), (None, "no id")]
    pieces = packing.pack(frame(spark, rows).coalesce(2), TOKENIZER, window=256).collect()
    tokenizer, found = Tokenizer.from_file(TOKENIZER), {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(p["ids"]) == 4 * p["length"]
        if p["doc_id"] != 7:
            found[p["doc_id"]] = found.get(p["doc_id"], []) + np.frombuffer(p["ids"], "<u4").tolist()
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows if i != 7}
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_every_labelled_text_enters_its_dictionary_from_start_to_end():
    texts = [b"%05d" % k + b"." * (10 * k) + b"end%05d" % k for k in range(1500)]
    examples = quality._examples(texts)
    assert 0.95 * quality.DICTIONARY_BYTES < len(examples) <= quality.DICTIONARY_BYTES
    assert all(b"%05d." % k in examples and b"end%05d" % k in examples for k in range(1, 1500))
    assert quality._examples([b"one", b"two"]) == b"one\ntwo" and quality._examples([]) == b""


def test_scores_tell_held_out_texts_apart(spark):
    good = [(k, " ".join(words(k, 80))) for k in range(300)]
    bad = [(1000 + k, " ".join(f"{w}###" for w in words(k, 80))) for k in range(100)]
    docs = frame(spark, [*good, *bad, (5000, None), (5001, "")])
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad if i % 4], "doc_id long, quality long")
    scored = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.score(quality.fit(docs, labels))("text").alias("s")).collect()}
    held_out = [i for i, _ in good + bad if i % 4 == 0]
    assert np.mean([(scored[i] >= quality.GOOD_FROM) == (i < 1000) for i in held_out]) > 0.95
    assert all(0 <= s <= 1 for s in scored.values())
    unfitted = quality.score(quality.fit(docs, labels.limit(0)))
    assert {r["s"] for r in docs.select(unfitted("text").alias("s")).collect()} == {0.5}


def test_mix_meets_its_shares_and_keeps_every_document(spark):
    rows = [(k, "the of and to in is that " * (k % 5 + 1)) for k in range(300)] + [(1000 + k, "der die und das ist nicht ein " * 2) for k in range(60)]
    docs = frame(spark, [*rows, (5000, None), (5001, "")]).withColumn("rate", F.lit("x"))
    labelled = spark.createDataFrame([(i, "de" if i >= 1000 else "en") for i, _ in rows if i % 3], "doc_id long, label string")
    mixed = mixing.mix(docs, labelled, {"en": 0.5, "de": 0.5})
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.count()
    tokens = {r["de"]: r["n"] for r in mixed.groupBy((F.col("doc_id") >= 1000).alias("de")).agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert tokens[True] / (tokens[True] + tokens[False]) == pytest.approx(0.5, abs=0.05)
    assert mixing.mix(docs.limit(0), labelled, {"en": 0.5, "de": 0.5}).count() == 0


def test_mixing_classifies_each_text_once_when_it_copies(spark, capsys):
    docs = frame(spark, [(k, " ".join(("the", "der")[k % 2] + w for w in words(k, 40))) for k in range(40)])
    labelled = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 1, "de").otherwise("en").alias("label"))
    mixed = mixing.mix(docs, labelled, {"en": 0.3, "de": 0.7})
    capsys.readouterr()
    mixed.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
