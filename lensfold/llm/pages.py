"""Main text of web pages, by site style trees.

The element trees of a host's pages are merged: elements reached by the same
tags and classes are one node of the host's style tree.  A node whose layout
and text hardly vary between different pages has low entropy and thus little
importance; such branches are notices and menus, and are cut from every page.
Tags that state a role (``nav``, ``footer`` ...) decide before any statistics.
Forms and names like ``ad`` or ``comments`` are weaker evidence: such branches
are left out, whatever their length, and come back only where the page has no
other text.  A form around an article is none of them, nor is anything around
the page's ``main``.  Blocks inside an article are cut where different articles
of the host repeat their text.

The tree is a table of counts: pages send a few hashes per node, which Spark
sums before it shuffles them, so a host with a third of all pages is no burden.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.llm.urls import host_of
from lensfold.operators.joins import broadcast_if_small
from lensfold.runtime import cut_lineage
from lensfold.sources.tables import read_table

# Nodes on fewer pages of a host are not judged; less important ones are cut.
LEAST_PAGES, LEAST_IMPORTANCE = 5, 0.25

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^'">]++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# Their content is text up to the end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line of text; all others separate blocks.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
# Elements that end where the next of the same group begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
# Elements that never hold main text, and words in a class, id or role that make it unlikely.
ASIDE = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu", "svg", "object", "canvas", *RAW}
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted related replies reply respond search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())

# Names with one of these parts speak of the page around: ``has-comments``, ``no-sidebar``.
ABOUT_PAGE = {"has", "hide", "is", "no", "not", "show", "with", "without"}
# Elements that no repetition removes.
CONTENT = {"body", "article", "main"}


class Node:
    """An open element: its place in the style tree, and whether its text counts."""

    __slots__ = ("parent", "tag", "path", "aside", "main", "cut", "doubtful", "holds")

    def __init__(self, parent: Node | None, tag: str, attributes: str, cut: frozenset[int]):
        names = sorted({w for m in NAMES.finditer(attributes) for w in m[1].strip("\"'").lower().split()}) if attributes else []
        self.parent, self.tag = parent, tag
        self.path = xxhash.xxh3_64_intdigest(f"{parent.path if parent else 0}/{tag}.{'.'.join(names)}") >> 1
        self.main = bool(parent and parent.main) or tag in ("article", "main")
        parts = [set(re.split(r"[-_]", n)) for n in names]
        named = tag not in ("body", "main") and any(p & ASIDE_WORDS and not p & ABOUT_PAGE for p in parts)
        self.aside = bool(parent and parent.aside) or tag in ASIDE or (
            tag == "header" and not self.main) or bool(attributes and HIDDEN.search(attributes))
        self.cut = bool(parent and parent.cut) or self.path in cut
        # What an article keeps: a form around it, and the page's main element whatever stands around it.
        self.doubtful = 2 if named else int(tag == "form")
        self.holds = 0 if self.aside or named else {"main": 2, "article": 1}.get(tag, 0)


def settle(texts: list[tuple[Node, str]], nodes: list[Node]) -> None:
    """Sets aside all doubtful elements; without other text the one with the most text comes back."""
    for n in reversed(nodes):
        if n.holds >= n.doubtful:
            n.parent.holds = max(n.parent.holds, n.holds)
            n.doubtful = 0 if n.holds else n.doubtful
    decided = {n for n in nodes if n.aside}
    while True:
        branch: dict[Node, Node] = {}  # the outermost doubtful element around each element
        for n in nodes:
            n.aside = n in decided or n.parent.aside or n.doubtful > 0
            if n not in decided and (n.doubtful or n.parent in branch) and (n.parent in branch or not n.parent.aside):
                branch[n] = branch.get(n.parent, n)
        sizes = Counter()
        for n, text in texts:
            if not n.aside and text.strip():
                return
            if n in branch:
                sizes[branch[n]] += len(text.strip())
        if not any(sizes.values()):
            return
        sizes.most_common(1)[0][0].doubtful = 0


def read_page(page: str, cut: frozenset[int] = frozenset()) -> tuple[list[tuple[Node, str]], list[Node]]:
    """The page's texts, each with its element, and all elements in page order.

    Forgives what browsers forgive: elements left open, stray end tags, and
    paragraphs that a new block ends.
    """
    top = node = Node(None, "", "", cut)
    texts, nodes, at = [], [], 0
    while at < len(page):
        m = TAG.search(page, at)
        if m is None:
            texts.append((node, entities.unescape(page[at:])))
            break
        if m.start() > at:
            texts.append((node, entities.unescape(page[at:m.start()])))
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            texts.append((node, " "))
        if m[1]:
            open_ = node
            while open_ is not top and open_.tag != tag:
                open_ = open_.parent
            if open_ is not top:
                node = open_.parent
        elif tag in VOID:
            continue
        elif tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            ends = SIBLINGS.get(tag) or (set() if tag in INLINE else {"p"})
            above = node
            while above is not top and (above.tag in INLINE or above.tag in ends or above.tag == "p"):
                if above.tag in ends:
                    node = above.parent
                above = above.parent
            node = Node(node, tag, m[3], cut)
            nodes.append(node)
        if tag not in INLINE:
            texts.append((node, " "))
    settle(texts, nodes)
    return texts, nodes


def main_text(page: str | None, cut: frozenset[int] = frozenset()) -> str:
    """The text of the page's articles, or without any of its whole body."""
    if not page:
        return ""
    texts = [(n, t) for n, t in read_page(page, cut)[0] if not n.aside]
    article, inside, outside = (" ".join("".join(some).split()) for some in (
        (t for n, t in texts if n.main), (t for n, t in texts if n.main and not n.cut), (t for n, t in texts if not n.cut)))
    return inside or article or outside


def node_digests(page: str | None) -> dict[int, tuple[int, int, int]]:
    """For each style tree node of a page: digests of what it stands in, its layout and its text.

    A block in an article stands in the articles' text, all else in the page.
    Words inside a line of an article are not judged, nor is its layout.
    """
    whole, article = crc32((page or "").encode("utf-8", "replace")), 0
    layout: dict[int, int] = {}
    content: dict[int, int] = {}
    inside: set[int] = set()
    texts, nodes = read_page(page or "")
    for n in nodes:
        if not n.aside and not (n.main and (n.tag in INLINE or n.tag in CONTENT)):
            layout.setdefault(n.path, 0)
            if n.main:
                inside.add(n.path)
        if n.parent.path in layout and n.parent.path not in inside:
            layout[n.parent.path] = crc32(n.tag.encode(), layout[n.parent.path])
    for n, text in texts:
        words = " ".join(text.split()).encode("utf-8", "replace")
        if n.main and not n.aside:
            article = crc32(words, article)
        while words and n is not None:
            if n.path in layout:
                content[n.path] = crc32(words, content.get(n.path, 0))
            n = n.parent
    return {path: (article if path in inside else whole, x, content.get(path, 0)) for path, x in layout.items()}


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """``(host, cut)``: the nodes of each host's style tree that carry no information.

    A node's importance is the entropy of its layouts and texts, relative to
    that of the pages or articles it stands in; copies of one therefore prove nothing.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch.host, batch.html, strict=True):
                rows += [(host, path, kind, value) for path, found in node_digests(page).items() for kind, value in enumerate(found)]
            yield pd.DataFrame(rows, columns=["host", "path", "kind", "digest"])

    counted = pages.select("host", "html").mapInPandas(digests, "host string, path long, kind int, digest long") \
        .groupBy("host", "path", "kind", "digest").agg(F.count("kind").cast("double").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    by_kind = counted.groupBy("host", "path", "kind").agg(entropy.alias("h"), F.sum("n").alias("pages"))
    variety, change = (F.max(F.when(F.col("kind") == 0, F.col("h"))), F.max(F.when(F.col("kind") > 0, F.col("h"))))
    return (by_kind.groupBy("host", "path").agg(
                F.max("pages").alias("pages"), variety.alias("variety"), F.try_divide(change, variety).alias("importance"))
            .where((F.col("pages") >= LEAST_PAGES) & (F.col("variety") > 0.5) & (F.col("importance") < LEAST_IMPORTANCE))
            .groupBy("host").agg(F.collect_set("path").alias("cut")))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", key: str = "page_id") -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page.

    Character references are decoded, white space becomes single spaces, and
    blocks are joined by one space in page order.  A null or empty page, and
    one without main text, gives an empty text.  Repeated rows stay; an empty
    table gives an empty result.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"),
                        host_of(F.col(url)).alias("host"))

    @F.pandas_udf("string")
    def text_of(page: pd.Series, cut: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, frozenset(c) if c is not None else frozenset())
                          for p, c in zip(page, cut, strict=True)], dtype=object)

    # One row per host: pages stay where they are unless there are very many hosts.
    cuts = broadcast_if_small(cut_lineage(unimportant_nodes(rows), "style-trees"))
    return rows.join(cuts, "host", "left").select(
        F.col("key").alias(key), F.col("url").alias(url), text_of("html", "cut").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(read_table(spark, folder, "pages"))
