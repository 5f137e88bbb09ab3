"""Quality rules over word and line counts, with cutoffs that bound how many good texts they reject.

Each rule rejects a text whose measure lies above a cutoff. The cutoffs are chosen per
stratum (length of the text) from labelled documents. Candidates are tested from the
highest down, as long as the exact binomial upper bound on the share of good texts that
the rule rejects stays within ``max_rejection``. Testing in a fixed order and stopping at
the first failure needs no correction for the number of candidates; the error is shared
out evenly among strata and rules (Bonferroni), so that all bounds hold together.

Measures and verdicts are column expressions, so documents never leave the JVM and are
never shuffled; only the counts behind the bounds reach the driver, at most one row per
stratum, rule and candidate.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words: space and \t to \r.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Strata begin at these numbers of words.
STRATA = (0, 100)
#: What the rules cut: shares of the characters or lines of a text that passed the base rules.
MEASURES = ("noise_share", "capital_share", "repeated_line_share")
CANDIDATES = tuple(round(0.02 * k, 2) for k in range(1, 50))
#: Share of a stratum's good texts that each rule may reject.
MAX_REJECTION = 0.02
CONFIDENCE = 0.95


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def _covered(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more; ``windows``: hashes by position."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(s: Column) -> Column:
        twin = lambda e, i: ((i > 0) & (F.get(s, i - 1)["h"] == e["h"])) | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(s, twin), lambda e: e["i"]))

    def lengths(p: Column) -> Column:
        new = F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    return _once(_once(ordered, positions), lengths)


def _repeated_words(words: Column) -> Column:
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))),
    )
    repeated = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(F.lit(0).cast("long"))
    return F.when(F.size(words) > WINDOW, _once(hashes, repeated)).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every document (doc_id, text); a null text counts as empty.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of ``SYMBOLS``;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words in
    5-word windows that occur twice or more in the text. Then ``n_capitals`` (A-Z),
    ``n_marks`` (``!`` and ``?``) and ``n_word_lines`` (lines with a word).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    line_counts = _once(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    word_counts = _once(_words(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        word_counts.alias("words"),
        line_counts.alias("lines"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        without("!?").cast("long").alias("n_marks"),
    )
    return counted.select(
        "doc_id",
        F.col("words.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"),
        "n_capitals",
        "n_marks",
        F.col("lines.n").cast("long").alias("n_word_lines"),
    )


def base_failed() -> Column:
    """Under ``MIN_WORDS`` words, or over 20 % of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _stratum() -> Column:
    stratum = F.lit(0)
    for k, start in enumerate(STRATA):
        stratum = F.when(F.col("n_words") >= start, k).otherwise(stratum)
    return stratum


def _measures() -> dict[str, Column]:
    characters, lines = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_word_lines"), F.lit(1))
    return {
        "noise_share": (F.col("n_symbols") + F.col("n_marks")) / characters,
        "capital_share": F.col("n_capitals") / characters,
        "repeated_line_share": F.col("n_dup_lines") / lines,
    }


def rejection_bound(rejected: int, good: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound, of confidence ``1 - error``, on a share seen ``rejected`` times in ``good``."""
    if rejected >= good:
        return 1.0

    def at_most(share: float) -> float:
        """Chance of ``rejected`` or fewer at this share."""
        logs = [
            math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(share) + (good - k) * math.log1p(-share)
            for k in range(rejected + 1)
        ]
        top = max(logs)
        return math.exp(top) * sum(math.exp(x - top) for x in logs)

    low, high = rejected / good, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        if at_most(middle) > error:
            low = middle
        else:
            high = middle
    return high


def choose_cutoffs(
    measured: DataFrame, labels: DataFrame, max_rejection: float = MAX_REJECTION, confidence: float = CONFIDENCE
) -> dict[tuple[int, str], float]:
    """Cutoffs by (stratum, measure), from ``labels`` (doc_id, quality: 1 good, 0 bad).

    A rule whose highest candidate isn't safe at this confidence, as with few labelled
    texts, gets no cutoff in that stratum and rejects nothing there.
    """
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = measured.where(~base_failed()).join(known, "doc_id").where(F.col("quality").isin(0, 1))
    # The number of candidates below a value says which of them would reject it.
    above = [sum((value > c).cast("int") for c in CANDIDATES).alias(name) for name, value in _measures().items()]
    ranked = rows.select(_stratum().alias("stratum"), "quality", *above)
    long = ranked.select(
        "stratum", "quality", F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("above")) for m in MEASURES))).alias("x")
    )
    counts: dict[tuple[int, str], list[list[int]]] = {}
    for r in long.groupBy("stratum", "quality", "x.measure", "x.above").count().collect():
        of = counts.setdefault((r["stratum"], r["measure"]), [[0] * (len(CANDIDATES) + 1) for _ in range(2)])
        of[r["quality"]][r["above"]] += r["count"]

    error = (1 - confidence) / (len(STRATA) * len(MEASURES))
    cutoffs = {}
    for key, (_, good) in counts.items():
        for k in reversed(range(len(CANDIDATES))):
            if rejection_bound(sum(good[k + 1 :]), sum(good), error) > max_rejection:
                break
            cutoffs[key] = CANDIDATES[k]
    return cutoffs


def judge(measured: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``: it passes the base rules and no measure exceeds its cutoff."""
    values, rejected = _measures(), F.lit(False)
    for (stratum, name), cutoff in sorted(cutoffs.items()):
        rejected = rejected | ((_stratum() == stratum) & (values[name] > cutoff))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document, with cutoffs chosen from ``labels``.

    The counts are checkpointed in the session's shared folder, so texts are read once.
    """
    measured = measure(docs).checkpoint()
    return judge(measured, choose_cutoffs(measured, labels))
