"""Mixing a corpus to target shares of its domains, with documents that belong to domains in part.

A classifier fitted on a labelled table gives each document a posterior over the domains.
Document rates are then found by projected gradient descent on a least-squares problem: the
tokens that documents contribute to each domain, weighted by rate and posterior, should meet
the targets, and no rate may be negative. Every step is one aggregation over the documents,
grouped by posterior; only one number per domain reaches the driver. A step changes a rate by
an amount that depends on the posterior alone, so a rate is recomputed from the few steps
taken and no table of rates is rewritten.

A rate of 1.4 means one copy of the document and, for 40 % of such documents, a second one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import labelled_texts

ROWS_PER_DOMAIN = 500
BUCKETS = 1 << 14
CHUNK_BYTES = 1 << 20
#: The descent ends when every domain is this close to its target, as a share of all tokens.
TOLERANCE = 1e-4
MAX_STEPS = 40


@dataclass(frozen=True)
class DomainModel:
    """Log-likelihoods of hashed byte triples by domain, and how strongly a text's mean decides."""

    domains: tuple[str, ...]
    table: np.ndarray
    sharpness: float


def _triples(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each position."""
    code = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << np.uint32(8) | data[2:].astype(np.uint32) << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 14)


def _means(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    return np.stack([table[_triples(np.frombuffer(t + b"  ", np.uint8))].mean(axis=0) if t else np.zeros(table.shape[1]) for t in texts])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, labelled: DataFrame, domains: list[str], rows_per_domain: int = ROWS_PER_DOMAIN) -> DomainModel:
    """Fit on the documents (doc_id, text) that ``labelled`` (doc_id, label: one of ``domains``) covers.

    ``rows_per_domain`` bounds the sample. Half of it gives the likelihoods; on the other half
    the sharpness is chosen under which the posteriors predict the labels best.
    """
    taken, _ = labelled_texts(docs, labelled.where(F.col("label").isin(domains)), rows_per_domain)
    counts = np.ones((BUCKETS, len(domains)))
    for d, domain in enumerate(domains):
        for text in taken.get(domain, [])[::2]:
            counts[:, d] += np.bincount(_triples(np.frombuffer(text + b"  ", np.uint8)), minlength=BUCKETS)
    table = np.log(counts / counts.sum(axis=0))
    rest = [(t, d) for d, domain in enumerate(domains) for t in taken.get(domain, [])[1::2]]
    if not rest:
        return DomainModel(tuple(domains), table.astype(np.float32), 1.0)
    means, truth = _means([t for t, _ in rest], table), np.array([d for _, d in rest])
    loss = {s: -np.log(_softmax(s * means)[np.arange(len(rest)), truth] + 1e-12).mean() for s in (2.0**k for k in range(0, 11))}
    return DomainModel(tuple(domains), table.astype(np.float32), min(loss, key=loss.get))


def membership(model: DomainModel) -> Callable[[Column], Column]:
    """A column function: text -> its posterior over the domains and its number of words.

    The whole text counts. A null or empty text has no words and belongs to all domains evenly.
    """
    table, n_domains = model.table, len(model.domains)

    @F.arrow_udf("struct<posterior: array<double>, tokens: long>")
    def member(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        posteriors, tokens, at = [np.zeros((0, n_domains))], [np.zeros(0, np.int64)], 0
        while at < len(texts):
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + CHUNK_BYTES)))
            data = np.frombuffer(b"".join(texts.slice(at, to - at).to_pylist()) + b"  ", np.uint8)
            edges = np.concatenate([[0], ends[at:to] - before])
            sizes = np.diff(edges)
            codes, sums = _triples(data), np.empty((to - at, n_domains))
            for d in range(n_domains):
                total = np.concatenate([[0.0], np.cumsum(table[:, d][codes], dtype=np.float64)])
                sums[:, d] = total[edges[1:]] - total[edges[:-1]]
            posteriors.append(_softmax(model.sharpness * sums / np.maximum(sizes, 1)[:, None]))
            blank = (data == 32) | ((data >= 9) & (data <= 13))
            starts = ~blank
            starts[1:] &= blank[:-1]
            starts[edges[:-1][sizes > 0]] = ~blank[edges[:-1][sizes > 0]]
            words = np.concatenate([[0], np.cumsum(starts)])
            tokens.append(words[edges[1:]] - words[edges[:-1]])
            at = to
        flat = np.concatenate(posteriors)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * n_domains, pa.int32()), pa.array(flat.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array(np.concatenate(tokens), pa.int64())], names=["posterior", "tokens"])

    # Otherwise a filter on what follows from the result runs it once more, in a worker of its own.
    return member.asNondeterministic()


def _rounded(posterior: Column) -> Column:
    """Three decimals, so that documents that belong alike share a rate."""
    return F.transform(posterior, lambda p: F.round(p, 3))


def rate(posterior: Column, steps: list[list[float]]) -> Column:
    """The rate after these steps, from a rate of 1; each step is projected to rates of 0 or more."""
    value = F.lit(1.0)
    for step in steps:
        value = F.greatest(F.lit(0.0), value + sum(F.round(posterior[d], 3) * x for d, x in enumerate(step)))
    return value


def solve(members: DataFrame, shares: list[float], total: float | None = None) -> list[list[float]]:
    """Steps whose rates bring the domains of ``members`` (posterior, tokens) to ``shares`` of ``total`` tokens.

    Without ``total``, it's the smallest at which no domain has to lose documents: scarce domains
    are repeated instead. Domains without a token are left out of the shares.
    """
    grouped = members.where(F.col("tokens") > 0).groupBy(_rounded(F.col("posterior")).alias("posterior")).agg(F.sum("tokens").alias("tokens"))
    grouped = grouped.checkpoint()

    def sums(steps: list[list[float]]) -> np.ndarray:
        each = (F.sum(F.col("tokens") * rate(F.col("posterior"), steps) * F.col("posterior")[d]) for d in range(len(shares)))
        return np.array([x or 0.0 for x in grouped.agg(*(c.alias(f"d{d}") for d, c in enumerate(each))).first()])

    natural = sums([])
    wanted = np.where(natural > 0, np.array(shares, dtype=float), 0.0)
    if wanted.sum() == 0:
        return []
    wanted /= wanted.sum()
    if total is None:
        total = float((natural[wanted > 0] / wanted[wanted > 0]).max())
    steps: list[list[float]] = []
    reached = natural
    while np.abs(reached - total * wanted).max() > TOLERANCE * total and len(steps) < MAX_STEPS:
        # The gradient, scaled by each domain's own tokens: their sum bounds the curvature, so steps of 1 never overshoot.
        steps.append([float(x) for x in (total * wanted - reached) / np.maximum(natural, 1e-9)])
        reached = sums(steps)
    return steps


def copies(rate_column: Column, doc_id: Column) -> Column:
    """A whole number of copies whose mean over documents is the rate; the same on every run."""
    draw = F.pmod(F.xxhash64(F.lit("copies"), doc_id), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate_column) + (draw < rate_column - F.floor(rate_column)).cast("long")).cast("long")


def mix(docs: DataFrame, labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """``docs`` with each document as often as its rate says, so that the domains' tokens meet ``shares``.

    ``labelled`` (doc_id, label) names the domain of some documents. No domain loses documents.
    """
    member = membership(fit(docs, labelled, list(shares)))
    members = docs.select(member("text").alias("m")).select("m.posterior", "m.tokens").checkpoint()
    steps = solve(members, list(shares.values()))
    rows = docs.select(F.struct(*docs.columns).alias("row"), member("text").alias("m"))
    rated = rows.select("row", copies(rate(F.col("m.posterior"), steps), F.col("row.doc_id")).cast("int").alias("n"))
    return rated.where("n > 0").select("row", F.explode(F.sequence(F.lit(1), "n"))).select("row.*")
