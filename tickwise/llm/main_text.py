"""Main text of web pages, from containers on which the pages of a host agree.

Each page's elements are scored by the text below them that isn't a menu, notice, advert or
the like. The page votes for the deepest element that holds nearly all of it, named by its
path of tags and classes with numbers left out. Votes are counted by host in Spark, and every
page is read again with its host's winning path. A page without such an element, or without
text in it, uses its own best element. What lies outside an ``article`` or ``main`` element goes.
Where pages have neither, a headline stays, and so do sections beside the element in the same
container, unless they are nothing but links, as menus without a telling name are.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import fresh_subdir, work_root

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)>?""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|\Z)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is never read as markup.
_RAW = frozenset("script style title textarea noscript iframe xmp template svg math".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold other blocks, which a page can vote for.
_CONTAINERS = frozenset("article body center div main section table tbody td tr".split())
_LEFT_OUT = frozenset("nav footer aside form menu button select dialog fieldset".split())
#: Classes, ids and roles of what isn't part of an article, alone or joined by dashes (``cookie-banner``), with numbers left out.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice overlay"
    " pagination paywall popup promo promoted promotion related replies reply respond search share sharing sidebar signup skip"
    " social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Names of an article's own elements. Joined names beside one tell of a feature of it (``post social-share``).
_OWN_NAMES = frozenset("article body content entry main page post site story text".split())
_CLOSED_BY_BLOCK = frozenset(["p"])
_CLOSED_BY_SELF = frozenset("li dd dt tr td th option".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINK = re.compile(r"(?:^|\s)href\s*=", re.I)
#: Elements nested deeper count as children of the one at this depth.
MAX_DEPTH = 256
#: The share of a page's text that the element it votes for must hold.
NEARLY_ALL = 0.8


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): (m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(source)} if "=" in source else {}


class _Element:
    __slots__ = ("tag", "path", "parent", "out", "depth", "heading", "headline", "link")

    def __init__(self, tag: str, source: str, parent: _Element | None) -> None:
        names = _attributes(source)
        joined = [[part for part in re.split(r"[-_\d]+", name) if part] for name in " ".join(names.values()).lower().split()]
        own = any(len(parts) == 1 and parts[0] in _OWN_NAMES for parts in joined)
        marked = any(parts and _LEFT_OUT_NAMES.issuperset(parts) and not (own and len(parts) > 1) for parts in joined)
        in_article = parent is not None and "article" in parent.path
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.heading = tag in _HEADINGS or (parent is not None and parent.heading)
        self.headline = tag == "h1" or (parent is not None and parent.headline)
        self.link = (tag == "a" and bool(_LINK.search(source))) or (parent is not None and parent.link)
        label = ".".join([tag, *sorted(re.sub(r"\d+", "#", c) for c in names.get("class", "").split())])
        self.path = f"{parent.path}>{label}" if parent else label
        self.out = bool(
            (parent and parent.out)
            or tag in _LEFT_OUT
            or (tag == "header" and not in_article)
            or (tag not in ("body", "article", "main") and marked and not (tag == "header" and in_article))
            or (source and _HIDDEN.search(source))
        )


def blocks(page: str) -> list[tuple[_Element, str, bool, bool]]:
    """The page's blocks of text in order, each with the container that holds it, whether it is more than links, and whether a headline.

    Left-out ones are missing.
    """
    found: list[tuple[_Element, str, bool, bool]] = []
    root = top = _Element("body", "", None)
    holder, text, at, prose, headline = top, [], 0, False, False

    def close() -> None:
        if text and (block := " ".join(html.unescape("".join(text)).split())):
            found.append((holder, block, prose, headline))
        text.clear()

    while True:
        token = _TOKEN.search(page, at)
        if not top.out and (part := page[at : token.start() if token else len(page)]):
            if not text:
                holder, prose, headline = top, False, top.headline
                while holder.tag not in _CONTAINERS:
                    holder = holder.parent
            text.append(part)
            prose = prose or ((top.heading or not top.link) and any(map(str.isalnum, html.unescape(part))))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in _BLOCKS:
            close()
        elif tag == "br":
            text.append(" ")
        if token[1]:
            element = top
            while element.parent and element.tag != tag:
                element = element.parent
            if element.parent:
                top = element.parent
        elif tag in _RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and tag not in ("html", "head", "body"):
            closed = _CLOSED_BY_SELF & {tag} or (_CLOSED_BY_BLOCK if tag in _BLOCKS else frozenset())
            element = top
            while closed and element.parent and element.tag not in closed and element.tag not in _CONTAINERS and element.tag not in ("ul", "ol", "dl"):
                element = element.parent
            if element.tag in closed and element.parent:
                top = element.parent
            top = _Element(tag, token[3], top if top.depth < MAX_DEPTH else top.parent)
    close()
    return found or [(root, "", False, False)]


def _best(found: list[tuple[_Element, str, bool, bool]]) -> tuple[str, int]:
    """Path of the deepest element with nearly all text, or of the article around it; and the text's length."""
    sizes: dict[_Element, int] = defaultdict(int)
    for holder, text, *_ in found:
        element: _Element | None = holder
        while element:
            sizes[element] += len(text)
            element = element.parent
    total = sum(len(text) for _, text, *_ in found)
    best = max((e for e, n in sizes.items() if n >= NEARLY_ALL * total), key=lambda e: (e.depth, e.path))
    element = best
    while element:
        if element.tag in ("article", "main"):
            best = element
            break
        element = element.parent
    return best.path, total


def _inside(path: str, within: str) -> bool:
    return path == within or path.startswith(within + ">")


def main_text(page: str, path: str | None) -> str:
    """The page's text in elements of this path, or in its own best one where there is none, and what belongs to it."""
    found = blocks(page)
    if not path or not any(_inside(holder.path, path) for holder, *_ in found):
        path = _best(found)[0]
    around, _, label = path.rpartition(">")
    if label.partition(".")[0] in ("article", "main"):
        return "\n".join(text for holder, text, *_ in found if _inside(holder.path, path))
    beside = around if ">" in around else path  # sections right below the body may be anything
    untitled = not any(headline and _inside(holder.path, beside) for holder, _, _, headline in found)
    return "\n".join(
        text
        for holder, text, prose, headline in found
        if _inside(holder.path, path) or (prose and _inside(holder.path, beside)) or (headline and untitled)
    )


def _vote(pages: pa.Array) -> pa.Array:
    votes = [_best(blocks(page or "")) for page in pages.to_pylist()]
    return pa.array([{"path": path, "size": size} for path, size in votes], pa.struct([("path", pa.string()), ("size", pa.int64())]))


def _read(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([main_text(page or "", path) for page, path in zip(pages.to_pylist(), paths.to_pylist(), strict=True)], pa.string())


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page (page_id, url, html).

    Blocks are joined by ``\\n``, with single spaces inside. A null or empty page has an empty
    text. Pages whose url has no host share a vote. The winning paths are written once, so
    that Spark knows their size when it decides how to join them.
    """
    spark = pages.sparkSession
    vote, read = F.arrow_udf(_vote, "struct<path: string, size: long>"), F.arrow_udf(_read, "string")
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    votes = rows.select("host", vote("html").alias("vote")).where(F.col("vote.size") > 0)
    counted = votes.groupBy("host", F.col("vote.path").alias("path")).agg(F.count(F.lit(1)).alias("n"))
    winners = counted.groupBy("host").agg(F.max(F.struct("n", "path"))["path"].alias("path"))
    folder = fresh_subdir(work_root(spark), "host-paths")
    winners.write.parquet(folder)
    known = spark.read.schema("host string, path string").parquet(folder)
    return rows.join(known, "host", "left").select("page_id", "url", read("html", "path").alias("text"))
