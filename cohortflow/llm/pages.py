"""Main text of web pages, with site templates removed.

Menus, notices and other furniture repeat across the pages of a host.  Every
element outside running prose is reduced to a hash of its subtree (tags and text,
no attributes), and Spark counts for each host on how many different pages it
occurs.  Subtrees that recur on ``MIN_PAGES`` of them are deleted.  What repeats too little
to be counted is recognised by element, role or class names; a name never deletes an
element that holds most of the text of the page, its ``main`` or its articles.  The
text of the ``main`` element remains, else of the ``article`` elements, else of the page.

Articles may be copied or share passages, and these belong to each of them.  Prose
elements inside ``article`` or ``main`` are therefore never counted, nor is a block
that holds most of its article's text.  Other blocks there, such as lists and tables,
count once for each different text around them, however many pages repeat it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.names import spare_name
from cohortflow.sources.staging import Staging

MIN_PAGES = 5  # different pages of a host with the same subtree

# A quote opens a value only after "=".  What is not closed lasts to the end of the page,
# so that no part of it is read twice.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"?+|'[^']*+'?+|[^\s>]*+))*+"
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|noscript|template|iframe|title|textarea)(?=[\s/>]){ATTRIBUTES}(?:>.*?(?:</(?P=raw)(?:[\s/][^>]*)?>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|(?P<unclosed>\Z))"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption li dt dd td th tr tbody thead tfoot caption".split())
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table div section article main body html blockquote td th".split())
# Elements, and words in class, id and role names, that mark page furniture.
FURNITURE = frozenset("nav footer aside form button select menu dialog svg canvas object audio video head".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs footer contentinfo complementary "
    "comment comments disqus respond reply replies share sharing social related recommended popup modal overlay search pagination pager toolbar "
    "skip widget widgets".split()
)


@dataclass(slots=True)
class Element:
    tag: str
    furniture: bool  # by its tag
    named: bool  # as furniture
    counted: bool
    parts: list[str]
    subtree: int = 0


def parse(html: str) -> tuple[list[Element], list[str | int]]:
    """Elements, and the page in order: texts, ``n`` where element n opens and
    ``~n`` where it closes.  Unclosed elements end with their parent."""
    elements: list[Element] = []
    order: list[str | int] = []
    opened: list[int] = []
    places: dict[str, list[int]] = defaultdict(list)  # where in ``opened`` each tag stands

    def text(part: str) -> None:
        if part:
            order.append(unescape(part) if "&" in part else part)
            if opened:
                elements[opened[-1]].parts.append(" ".join(part.split()))

    def close(depth: int) -> None:
        while len(opened) > depth:
            n = opened.pop()
            element = elements[n]
            places[element.tag].pop()
            element.subtree = xxhash.xxh64_intdigest("\x1f".join([element.tag, *element.parts])) - (1 << 63)
            element.parts = []
            order.append(~n)
            if opened:
                elements[opened[-1]].parts.append(str(element.subtree))

    def find(tags: set[str] | frozenset[str], stop: frozenset[str]) -> int | None:
        """The outermost of the given elements that is open inside all of ``stop``."""
        within = max((places[t][-1] for t in stop if places[t]), default=-1)
        return min((places[t][-1] for t in tags if places[t] and places[t][-1] > within), default=None)

    at = 0
    for found in MARKUP.finditer(html):
        text(html[at : found.start()])
        at = found.end()
        if found["unclosed"] is not None:  # no tag after all
            text(found[0])
            continue
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if found["end"]:
            if (depth := find({tag}, frozenset())) is not None:
                close(depth)
            continue
        if tag in BLOCKS and (depth := find({"p"}, CONTAINERS)) is not None:
            close(depth)
        if tag in CLOSES_ITSELF and (depth := find(CLOSES_ITSELF[tag], frozenset({"ul", "ol", "dl", "table", "select"}))) is not None:
            close(depth)
        heads_page = not places["article"] and not places["main"]
        prose = tag in PROSE and not heads_page
        names = NAMES.findall(found["attributes"])
        words = {w.lower() for name in names for w in NAME_PARTS.findall(name)}
        furniture = tag in FURNITURE or tag == "header" and heads_page
        named = bool(words & FURNITURE_NAMES) or "header" in words and heads_page
        if tag in ("html", "body", "main", "article"):
            named = tag == "article" and bool(words & {"comment", "comments", "related", "ad", "ads", "promo"})
        elements.append(Element(tag, furniture, named, tag in BLOCKS and not prose and tag not in ("html", "body", "main", "article"), []))
        order.append(len(elements) - 1)
        if tag in VOID:
            order.append(~(len(elements) - 1))
        else:
            places[tag].append(len(opened))
            opened.append(len(elements) - 1)
    text(html[at:])
    close(0)
    return elements, order


def counted_subtrees(html: str | None) -> list[dict]:
    """The subtrees of a page that may be templates; inside ``article`` or ``main``
    with a hash of the longest text around them there."""
    elements, order = parse(html or "")
    around: dict[int, tuple[int, str]] = {}
    sizes, region_of = [0] * len(elements), {}
    for forward in (True, False):
        longest = [(0, "")]  # text so far of the page and of each open region
        regions: list[int] = []
        total = 0
        for part in order if forward else reversed(order):
            if isinstance(part, str):
                words = " ".join(part.split())
                longest[-1] = max(longest[-1], (len(words), words))
                total += len(words)
                continue
            n, opens = (part, forward) if part >= 0 else (~part, not forward)
            if opens:
                sizes[n] = total
                if regions and elements[n].counted:
                    region_of[n] = regions[-1]
                    around[n] = max(around.get(n, (0, "")), longest[-1])
                if elements[n].tag in ("article", "main"):
                    regions.append(n)
                    longest.append((0, ""))
            else:
                sizes[n] = total - sizes[n]
                if elements[n].tag in ("article", "main"):
                    regions.pop()
                    inner = longest.pop()
                    longest[-1] = max(longest[-1], inner)
    found = {
        (e.subtree, xxhash.xxh64_intdigest(around[n][1]) - (1 << 63) if n in around else None)
        for n, e in enumerate(elements)
        if e.counted and (n not in region_of or 2 * sizes[n] <= sizes[region_of[n]])
    }
    return [{"subtree": subtree, "around": text} for subtree, text in found]


def named_furniture(elements: list[Element], order: list[str | int]) -> list[bool]:
    """Whether each element is furniture by its name, and does not hold more than
    half of the text of the page, of ``main`` or of the articles."""
    if not any(e.named for e in elements):
        return [False] * len(elements)
    held = np.zeros((len(elements), 3), np.int64)
    total, within = np.zeros(3, np.int64), np.array([1, 0, 0])
    deleted = 0
    for part in order:
        if isinstance(part, str):
            if not deleted:
                total += (within > 0) * len("".join(part.split()))
            continue
        n, change = (part, 1) if part >= 0 else (~part, -1)
        element = elements[n]
        deleted += change * element.furniture
        within += (0, change * (element.tag == "main"), change * (element.tag == "article" and not element.named))
        held[n] = total - held[n]  # the total before it, then what it added
    return [e.named and not most for e, most in zip(elements, (2 * held > total).any(axis=1).tolist())]


def main_text(html: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The main text of a page: one line per block, white space as single blanks,
    blocks two line breaks apart.  ``templates`` are subtrees to delete."""
    elements, order = parse(html or "")
    gone = [e.furniture or named or e.counted and e.subtree in templates for e, named in zip(elements, named_furniture(elements, order))]
    region = next((t for t in ("main", "article") if any(e.tag == t and not g for e, g in zip(elements, gone))), None)
    blocks: list[list[str]] = [[]]
    deleted, inside = 0, int(region is None)
    for part in order:
        if isinstance(part, str):
            if inside and not deleted:
                blocks[-1].append(part)
            continue
        n, change = (part, 1) if part >= 0 else (~part, -1)
        deleted += change * gone[n]
        inside += change * (elements[n].tag == region)
        if elements[n].tag in BLOCKS:
            blocks.append([])
        elif elements[n].tag in ("br", "td", "th"):
            blocks[-1].append(" ")
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(line for line in lines if line)


def site_templates(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """``(host, page, templates)``: for each page, by the hash of its html, its
    subtrees that recur on at least ``MIN_PAGES`` different pages of the host, or in
    as many different articles."""

    @F.pandas_udf("array<struct<subtree:long,around:long>>")
    def subtrees(htmls: pd.Series) -> pd.Series:
        return htmls.map(counted_subtrees)

    staging = Staging(pages.sparkSession, "site-templates")
    named = pages.select(host.alias("host"), F.xxhash64(html_col).alias("page"), F.coalesce(F.col(html_col), F.lit("")).alias("html")).where("host != ''")
    seen = staging.write(named.select("host", "page", subtrees("html").alias("subtrees"))).select("host", "page", F.inline("subtrees"))
    places = seen.select("host", "subtree", F.coalesce("around", "page").alias("place")).distinct()
    # stored tables have a known size: Spark broadcasts them only if they are small
    recurring = staging.write(places.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_PAGES).select("host", "subtree"))
    return staging.write(seen.join(recurring, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_set("subtree").alias("templates")))


def page_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without the html, with the columns ``text`` and ``n_chars``.

    NULL and empty pages, and pages of nothing but furniture elements, have an empty
    text.
    A page without a host in its address is cleaned by names alone.  Repeated
    pages count once as evidence and keep their rows.  Columns of ``pages`` named
    ``text`` or ``n_chars`` are replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    at, page, known = (spare_name(pages, name) for name in ("host", "page", "templates"))
    templates = site_templates(pages, host, html_col).toDF(at, page, known)

    @F.pandas_udf("string")
    def text(htmls: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(() if k is None else k)) for h, k in zip(htmls, known)], dtype=object)

    joined = pages.withColumn(at, host).withColumn(page, F.xxhash64(html_col)).join(templates, [at, page], "left")
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return joined.select(*kept, text(html_col, known).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
