"""Main text of web pages by site style trees.

Pages are cut into blocks, each with its place in the document: the chain of
enclosing elements with their classes.  The places of all pages of a host form
its style tree.  What a place or a text tells about a page is its entropy
relative to the largest one possible on that host: a text that stands at the
same place of nearly every page tells nothing and is removed, and so is a
place whose texts hardly vary.

Menus, headers, footers, side bars, adverts, forms and comments often differ
from page to page, so their elements and class names mark them first;
entropy removes the boilerplate that carries no such mark.  Pages of a host
with equal blocks count as one: copies of an article do not make it boilerplate.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import free_name, stored
from leadflow.llm.url_rules import split_url

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>.*?(?:</\1\s*>|\Z)"
                 r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
APART = frozenset("nav footer aside head button dialog menu article".split())  # an article inside is a teaser or a comment
ASIDE = frozenset("nav header footer aside form head button dialog menu".split())
# Words in class, id and role values that mark what is not part of an article.
# A name that begins so, like no-sidebar, tells of something outside its element.
ABOUT = ("no-", "has-", "with-", "without-", "hide-")
# An element begins where the elements named here end, if they were left open.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
        "tr": {"tr", "td", "th", "p"}}
HEADING = re.compile(r">h[1-6]$")
ASIDE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer header masthead menu nav navbar navigation newsletter notice popup promo related search share sidebar social
    sponsor sponsored subscribe toolbar""".split())


def marked_names(values: str) -> set[str]:
    """The words in class, id and role values that mark an element."""
    names = (value for value in values.split() if not value.startswith(ABOUT))
    return ASIDE_NAMES.intersection(word for name in names for word in re.split(r"[^a-z]+", name))


def blocks(page: str | None) -> list[tuple[str, str]]:
    """(place, text) of each block outside marked elements, in page order.

    A place is a key of the enclosing elements and their classes, and the name of the innermost one.

    If the page has an ``article`` or ``main`` element only blocks inside one
    count.  An element that wraps one is not marked, whatever its class says,
    unless the inner one is marked itself.  White space becomes single spaces and empty blocks are left out.
    """
    found: list[tuple[str, str, bool, tuple[int, ...]]] = []
    stack: list[tuple[str, str, tuple[int, ...]]] = []  # element, place, marked elements around it by where they start
    wrappers: set[int] = set()  # marked elements that turn out to hold the article
    parts: list[str] = []
    inside, place, marks, at = 0, "", (), 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((place, text, inside > 0, marks))

    for tag in TAG.finditer(page or ""):
        parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        if tag[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                inside -= sum(e[0] in ("article", "main") for e in stack[depth:])
                del stack[depth:]
        elif name not in VOID:
            while stack and stack[-1][0] in ENDS.get(name, ()):
                stack.pop()
            values = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in NAMES.findall(tag[4] or "")]
            # The header of an article holds its title.
            marks_here = marked_names(" ".join(value for _, value in values)) - ({"header"} if inside else set())
            marked = name in ASIDE and not (name == "header" and inside) or bool(marks_here)
            # Ids and numbers differ from page to page, so they say nothing of the place.
            style = re.sub(r"\d+", "", " ".join(value for kind, value in values if kind == "class"))
            above = stack[-1] if stack else ("", "", ())
            if name in ("article", "main"):
                inside += 1
                if above[2] and not marked and (name == "main" or not any(e[0] in APART for e in stack)):
                    wrappers.update(above[2])
            stack.append((name, f"{key(above[1], style):x}>{name}", above[2] + ((tag.start(),) if marked and name not in ("html", "body") else ())))
        place, marks = stack[-1][1:] if stack else ("", ())
    parts.append((page or "")[at:])
    close()
    found = [block for block in found if wrappers.issuperset(block[3])]
    main = any(i for _, _, i, _ in found)
    return [(p, t) for p, t, i, _ in found if i or not main]


def key(place: str, text: str = "") -> int:
    """A 64-bit key of a place, or of a text at it."""
    return int.from_bytes(blake2b(f"{place}\0{text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def style_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page a key of all its blocks, its distinct places and, for each, its distinct texts; the place itself has text key 0."""
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"], batch["html"]):
            found = blocks(page)
            keys = [(key(p), key(p, t)) for p, t in dict.fromkeys(found)]
            keys += [(place, 0) for place in {place for place, _ in keys}]
            rows.append((host, key("\0".join(f"{p}\0{t}" for p, t in found)), [k for k, _ in keys], [k for _, k in keys]))
        yield pd.DataFrame(rows, columns=["host", "page", "places", "contents"])


def unimportant(pages: DataFrame, least_pages: int = 20, importance: float = 0.05) -> DataFrame:
    """(host, keys): texts and places of importance up to ``importance``, on hosts with ``least_pages`` such places."""
    different = (pages.mapInPandas(style_rows, "host string, page long, places array<long>, contents array<long>")
                 .dropDuplicates(["host", "page"]))
    seen = (different.select("host", F.explode(F.arrays_zip("places", "contents")).alias("at"))
            .groupBy("host", F.col("at.places").alias("place"), F.col("at.contents").alias("content")).agg(F.count(F.lit(1)).alias("n")))
    seen = stored(seen, "site-styles")
    n = F.when(F.col("content") != 0, F.col("n"))
    places = (seen.groupBy("host", "place").agg(F.max(F.when(F.col("content") == 0, F.col("n"))).alias("pages"),
                                                F.sum(n).alias("texts"), F.sum(n * F.log(n)).alias("weighted"))
              .where(F.col("pages") >= least_pages))
    entropy = F.log("texts") - F.col("weighted") / F.col("texts")
    low_places = places.where(entropy / F.log("pages") <= importance).select("host", F.col("place").alias("key"))
    common = seen.where((F.col("content") != 0) & (F.col("n") >= least_pages / 2))
    low_texts = (common.join(places.select("host", "place", "pages"), ["host", "place"])
                 .where(F.log(F.col("pages") / F.col("n")) / F.log("pages") <= importance).select("host", F.col("content").alias("key")))
    return stored(low_places.union(low_texts).groupBy("host").agg(F.collect_set("key").alias("low")), "site-boilerplate")


def important(found: list[tuple[str, str]], low: set[int]) -> list[str]:
    """The texts of the blocks that ``low`` does not name.

    A heading that many pages have, such as "Ingredients", stays if what follows it does.
    """
    kept: list[str] = []
    follows = False
    for place, text in reversed(found):
        follows = not (key(place) in low or key(place, text) in low) or follows and bool(HEADING.search(place))
        if follows:
            kept.append(text)
    return kept[::-1]


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``out_col``, replacing a column of that name.

    Blocks are joined by line feeds.  A null or empty page has the empty text.
    Repeated rows each get their text; a page is read whole, however long.
    Pages without a usable address form one site.
    """
    host = split_url(F.col(url_col))[0]
    low = unimportant(pages.select(host.alias("host"), F.col(html_col).alias("html")))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lows in batches:
            out = []
            for page, drop in zip(texts, lows):
                found = blocks(page)
                out.append("\n".join([t for _, t in found] if drop is None else important(found, set(drop))))
            yield pd.Series(out, dtype=object)

    site, keys = free_name(pages, "site"), free_name(pages, "low")
    joined = pages.withColumn(site, host).join(low.select(F.col("host").alias(site), F.col("low").alias(keys)), site, "left")
    kept = [F.col(c) for c in pages.columns if c != out_col]
    return joined.select(*kept, extract(F.col(html_col), F.col(keys)).alias(out_col))
