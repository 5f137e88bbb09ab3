"""Corpus jobs that rewrite or measure texts, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import fingerprints, lines, main_text, pseudonyms, repeats, rules

LONG = "This line is long enough to count as a repeated one"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: nulls, empty ones, ties, repeated rows, accents, and a column with a clashing name."""
    words = np.random.default_rng(7).choice(["alpha", "Beta,", "gämma", "δ", "e!!", "###"], 4000)
    rows = [(k, f"{LONG}\nown line {k}\n  {LONG.upper()} \n" + " ".join(words[40 * k : 40 * k + 60])) for k in range(1, 8)]
    rows += [(20, None), (21, ""), (22, "\n\n"), (23, " ".join(words)), (24, " ".join(words[100:900])), (24, " ".join(words[100:900])), (25, "a b c d e f " * 30), (None, LONG)]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")


def texts(docs) -> list[tuple[int | None, str]]:
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_repeated_lines_stay_in_the_last_document_only(docs):
    holders = defaultdict(list)
    key = lambda line: line.strip(" \t\n\r\v\f").translate({c: c + 32 for c in range(65, 91)})
    order = lambda i: float("-inf") if i is None else i
    for i, text in texts(docs):
        for k in {key(x) for x in text.split("\n")}:
            holders[k].append(order(i))
    expected = Counter()
    for i, text in texts(docs):
        all_lines = text.split("\n")
        kept = [x for x in all_lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == order(i)]
        expected[(i, "\n".join(kept), len(all_lines), len(all_lines) - len(kept))] += 1
    found = lines.strip_repeated_lines(docs).select("doc_id", "stripped.*")
    assert Counter(map(tuple, found.collect())) == expected


def test_runs_are_merged_level_by_level(spark):
    runs = lines.LineRuns(spark, fanout=2)
    for batch in range(4):
        runs.add(spark.createDataFrame([(batch, bytearray(b"k")), (batch, bytearray(bytes([batch])))], "doc_id long, key binary"))
    assert [len(level) for level in runs._levels] == [0, 0, 1]
    assert [(bytes(r["key"]), r["n_docs"], r["last_doc"]) for r in runs.repeated(2).collect()] == [(b"k", 4, 3)]


def test_repeated_passages_go_byte_by_byte(docs):
    length, places = 50, Counter()
    data = [(i, t.encode()) for i, t in texts(docs)]
    for _, b in data:
        places.update(b[k : k + length] for k in range(len(b) - length + 1))
    expected = Counter()
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if places[b[k : k + length]] > 1:
                gone[k : k + length] = True
        spans = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        expected[(i, bytes(np.frombuffer(b, np.uint8)[~gone]), len(b), int(gone.sum()), spans)] += 1
    found = repeats.remove_repeats(docs, length).select("doc_id", "cut.*").collect()
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found) == expected


def test_counts_of_words_and_lines(docs):
    expected = Counter()
    for i, text in texts(docs):
        words, worded = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        expected[(i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(worded) - len(set(worded)), len(repeated))] += 1
    found = rules.measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == expected


def test_rejection_bound_is_exact():
    assert rules.rejection_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert rules.rejection_bound(5, 5, 0.05) == 1.0
    bound = rules.rejection_bound(2, 50, 0.01)
    at_most_two = sum(c * bound**k * (1 - bound) ** (50 - k) for k, c in ((0, 1), (1, 50), (2, 1225)))
    assert at_most_two == pytest.approx(0.01)


def test_cutoffs_spare_good_texts_and_need_enough_of_them(spark):
    rows = [(k, "plain words of a text " * 30 if k % 3 else "noisy### words$$$ of%%% text&&& " * 3 + f"{k} " * 4) for k in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text", F.concat_ws(" ", "text", F.sha2("text", 256)))
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(1500)], "doc_id long, quality long")
    measured = rules.measure(docs).withColumn("n_repeat_words", F.lit(0).cast("long"))
    judged = rules.judge(measured, rules.choose_cutoffs(measured, labels)).join(labels, "doc_id")
    assert judged.where("quality = 1 and not kept").count() == 0
    assert rules.choose_cutoffs(measured, labels.where("doc_id < 90")) == {}


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    # Values below are made up for the test.
    rows = [(1, "card 4539578763621486, again 4539578763621486; on 2020-02-30 and 2021-03-04"), (2, "4539578763621486$$$ 10.1.2.300 10.1.2.30"), (3, None), (4, "")]
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    cards = re.findall(r"\d{16}", found[1]["text"] + " " + found[2]["text"])
    assert len(cards) == 3 and len(set(cards)) == 1 and cards[0] != "4539578763621486"
    digits = [int(c) for c in cards[0]]
    assert (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10 == 0
    assert "2020-02-30" in found[1]["text"] and "2021-03-04" not in found[1]["text"]
    assert "10.1.2.300" in found[2]["text"] and "10.1.2.30 " not in found[2]["text"] + " "
    assert (found[3]["text"], found[3]["n_replaced"], found[4]["text"]) == (None, 0, "")


def test_values_beside_other_digits_and_in_other_orders(spark):
    # All numbers are made up for the test.
    card, spaced = "4539578763621486", "4539 5787 6362 1486"
    hidden = [f"{c}{after}" for c in (card, spaced) for after in (" 12/27", " 2027", " 123", f" {card}")] + [f"12 {spaced}", f"27 {card}", f"{card} 12-05-2024"]
    hidden += ["555-123-4567", "(555) 123-4567", "030 1234567", "06 12 34 56 78", "31.12.2024", "12/31/2024", "1/5/2024", "2024/12/31"]
    kept = ["4539578763621487 12/27", "31.02.2024", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", "version 1.2.3", "12/27"]
    rows = [(k, f"a {text}, b") for k, text in enumerate(hidden + kept)]
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    for k, text in rows:
        new = found[k]["text"]
        assert (new == text) == (k >= len(hidden)), (text, new)
        assert card not in new and spaced not in new
        assert re.sub(r"\d+", "#", new) == re.sub(r"\d+", "#", text)
    assert found[0]["text"].endswith(" 12/27, b") and found[1]["text"].endswith(" 2027, b")
    assert found[3]["n_replaced"] == found[7]["n_replaced"] == found[10]["n_replaced"] == 2


def test_digits_are_permuted(spark):
    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    assert values.select(pseudonyms.permute(F.col("v"), 10, "k").alias("p")).distinct().count() == 1000


def test_spans_and_common_extensions():
    one, other = fingerprints.PrefixHashes(b"xxhello world"), fingerprints.PrefixHashes(b"hello worms")
    assert one.common(2, other, 0) == 9 and one.common(0, other, 0) == 0 and one.common(13, other, 0) == 0
    assert one.span(2, 7) == other.span(0, 5)


def test_likeness_of_texts_with_scattered_edits():
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), n)) for n in rng.integers(2, 10, 2000)]
    like = lambda one, other: fingerprints.likeness(*(fingerprints.fingerprint(x.encode()) for x in (one, other)))
    for size in (200, 2_000, 20_000):
        words = list(rng.choice(vocabulary, size))
        edited = [w if k % 50 else "changed" for k, w in enumerate(words, 25)]
        assert like(" ".join(words), " ".join(edited)) > 0.7
        assert like(" ".join(words), " ".join(rng.choice(vocabulary, size))) < 0.1
    assert like("x" * 9000, "x" * 4000 + "y" + "x" * 5000) > 0.9
    assert 0.3 < like("call me at noon", "call me at nine") < 1
    assert like("\n".join(["one line, often repeated"] * 900), "\n".join(["one line, often repeated"] * 450 + ["x"] + ["one line, often repeated"] * 450)) > 0.9
    assert like("", "some text") == 0 and like("", "") == 1


def test_edited_texts_follow_the_order_of_ids(docs):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = sorted(texts(unique), reverse=True)
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(unique).collect()}
    assert len(found) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i]["near_edited"] <= 1 and 0 <= found[i]["near_next"] <= 1
    assert found[23]["near_edited"] > 0.4


PAGE = (
    '<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body><header>Site</header><nav><a href="/">Home</a></nav>'
    '<div class="cookie-notice">We use cookies</div><div class="post-{n}"><h1>Head &amp; more</h1><p>One <b>two</b>\n  three<p>Four</p></div>'
    '<div id="comments"><p>First!</p></div><footer>(c)</footer></body></html>'
)


def test_main_text_of_pages(spark):
    rows = [(k, f"http://a.example/{k}", PAGE.replace("{n}", str(k))) for k in range(3)] + [(3, None, None), (4, "x", ""), (5, "http://b.example", "<p>a&#10;b<p>c")]
    found = {r["page_id"]: r["text"] for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "Head & more\nOne two three\nFour", 1: found[0], 2: found[0], 3: "", 4: "", 5: "a b\nc"}


def test_main_text_keeps_what_stands_beside_the_longest_part(spark):
    menu, long = '<div class="top"><a href="/">Home</a> | <a href="/b">More</a></div>', "word " * 200
    pages = [
        f'{menu}<div class="post"><h1>Head</h1><div class="entry"><p>{long}</p></div></div>',
        f'{menu}<div class="post"><h2><a href="/2">Linked head</a></h2><div class="entry"><p>{long}</p></div><div class="end">See <a href="/3">this</a></div></div>',
        f'{menu}<div class="post"><div class="entry"><p>{long}</p><ul><li><a href="/4">Source</a></ul></div></div>',
        f"{menu}<table><tr><td>{long}<tr><td>Last row</table>",
    ]
    rows = [(k, "http://a.example/", page) for k, page in enumerate(pages)]
    found = {r["page_id"]: r["text"].split("\n") for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    long = long.strip()
    assert found == {0: ["Head", long], 1: ["Linked head", long, "See this"], 2: [long, "Source"], 3: [long, "Last row"]}


def test_main_text_of_containers_with_misleading_names(spark):
    body = "<h1>Head</h1><p>" + "word " * 100 + "</p>"
    side = "<div>Elsewhere: a note beside the article</div><p>All rights reserved.</p>"
    names = ['class="site has-sidebar"', 'class="content no-header"', 'class="post social-share"', 'id="search-engines-explained"']
    pages = [f"<div {name}><article>{body}</article></div>{side}" for name in names] + [f"<div {name}>{body}</div>" for name in names]
    pages += [f'<h1>Head</h1><div class="text">{body[13:]}</div>{side}', f'<article>{body}<div class="comments">I agree</div><div id="ad-12">Buy</div></article>']
    rows = [(k, f"http://{k}.example/", page) for k, page in enumerate(pages)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {k: "Head\n" + ("word " * 100).strip() for k in range(len(pages))}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality long")
    assert lines.strip_repeated_lines(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert rules.apply_rules(none, labels).count() == 0
    assert fingerprints.compare_with_next(none).count() == 0
    assert pseudonyms.pseudonymise(none, "k").count() == 0
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
