"""Main text of web pages: page furniture goes by its role, site templates by how often a host repeats them."""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable, Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.joins import broadcast_if_small
from quotelake.llm.text import map_texts
from quotelake.session import checkpoint_root

LEAST_PAGES = 5
LEAST_SHARE = 0.1
ENOUGH_PAGES = 100
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>|<[!?][^>]*>", re.S
)
# Elements without page text, whose content is not read as markup.
OPAQUE = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style noscript template svg textarea select title".split()}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
PROSE = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th figure figcaption".split())
CONTENT = frozenset("html body main article".split())
FURNITURE = frozenset("head nav footer aside form menu dialog button iframe".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar "
    "social sponsor sponsored subscribe".split()
)


def _names(attributes: str) -> list[str]:
    """The element's classes, id and role in lower case."""
    return [name for value in NAMES.findall(attributes) for name in value.strip("\"'").lower().split()]


def _names_furniture(tag: str, names: list[str], words: frozenset[str] | set[str]) -> bool:
    """Whether a name says that the element is one of ``words``.

    The word must begin or end the name, as in ``site-footer`` but not in
    ``job-search-guide``. On an article it must be the whole name, and names on the
    page itself tell what surrounds the text, as in ``<body class="has-sidebar">``.
    """
    if tag in ("html", "body"):
        return False
    if tag in CONTENT:
        return not words.isdisjoint(names)
    ends = (re.findall("[a-z]+", name) for name in names)
    return any(found and (found[0] in words or found[-1] in words) for found in ends)


class Element:
    """An open or closed element: its tag, its parent, whether it is furniture, and a hash of its subtree."""

    __slots__ = ("tag", "parent", "furniture", "closed", "article", "parts", "hash", "nested")

    def __init__(self, tag: str, names: list[str], parent: Element | None) -> None:
        self.tag, self.parent, self.closed, self.hash, self.nested = tag, parent, False, 0, 0
        self.article = bool(parent and parent.article) or tag in ("article", "main")
        header = not self.article and (tag == "header" or _names_furniture(tag, names, {"header"}))
        self.furniture = tag in FURNITURE or header or _names_furniture(tag, names, FURNITURE_NAMES)
        self.parts = [tag, *sorted({word for name in names for word in re.findall("[a-z]+", name)})]

    def close(self) -> None:
        self.hash = xxhash.xxh3_64_intdigest("\0".join(self.parts)) - 2**63
        if self.parent:
            self.parent.parts.append(str(self.hash))
        self.parts = []

    def template_candidate(self) -> bool:
        """Whether the subtree may be judged by its repeats: not the page itself, and not the prose of an article."""
        return self.tag not in ("html", "body", "article", "main", "") and not (self.article and self.tag in PROSE)


def blocks(page: str) -> list[tuple[int, str, Element]]:
    """The page's text in order: number of the block, a piece of its text, and the element that holds it.

    Tags that are never closed end with their parent. An element counts as
    furniture only if it is closed, so a forgotten end tag cannot hide the rest;
    only an open script or style lasts to the end of the page. Inline elements are
    part of the text around them, but for furniture such as ``<span class="ad">``.
    The page is read once from front to back, however broken it is.
    """
    root = top = Element("", [], None)
    found: list[tuple[int, str, Element]] = []
    held: list[str] = []
    at = block = 0
    never_closed: set[str] = set()

    def keep(element: Element) -> None:
        text = html.unescape("".join(held))
        held.clear()
        if words := " ".join(text.split()):
            element.parts.append(words)
        if words or text and found and found[-1][0] == block:
            found.append((block, text, element))

    # Past the last ">" no tag can end, so nothing is tried there.
    last = page.rfind(">") + 1
    while m := MARKUP.search(page, at, last):
        held.append(page[at : m.start()])
        at = m.end() if not m[0].startswith("<!--") or m[0].endswith("-->") else len(page)
        tag, ends, attributes = (m[2] or m[5] or "").lower(), m[1] or m[4], m[3] or m[6] or ""
        if not tag or ends and tag in OPAQUE:
            continue
        if tag in OPAQUE:
            close = None if tag in never_closed else OPAQUE[tag].search(page, at)
            never_closed.update(() if close else (tag,))
            at = close.end() if close else len(page) if tag in ("script", "style") else at
            continue
        if tag == "br":
            held.append(" ")
            continue
        names = [] if ends else _names(attributes)
        if tag in INLINE and not ends and not (names and _names_furniture(tag, names, FURNITURE_NAMES)):
            top.nested += top.tag == tag
            continue
        if ends:
            element = top
            while element.parent and element.tag != tag:
                element = element.parent
            if tag in INLINE and (element.nested or not element.parent):
                element.nested -= bool(element.parent)
                continue
        keep(top)
        block += tag not in INLINE
        if ends:
            if element.parent:
                element.closed = True
                while top is not element.parent:
                    top.close()
                    top = top.parent
            continue
        while top.parent and (top.tag == "p" and tag not in INLINE or top.tag == tag == "li"):
            top.close()
            top = top.parent
        element = Element(tag, names, top)
        if tag not in VOID:
            top = element
    held.append(page[at:])
    keep(top)
    while top is not root:
        top.close()
        top = top.parent
    return found


def _judge(elements: Iterable[Element], gone: Callable[[Element], bool]) -> dict[Element | None, bool]:
    """For the elements and all above them: whether ``gone`` holds for it or for one above. Each is asked once."""
    known: dict[Element | None, bool] = {None: False}
    for element in elements:
        path = []
        while element not in known:
            path.append(element)
            element = element.parent
        hidden = known[element]
        for element in reversed(path):
            hidden = known[element] = hidden or gone(element)
    return known


def main_text(page: str, templates: set[int] = frozenset()) -> str:
    """Blocks outside furniture and templates, one per line; if there is an article, only what lies in it."""
    found = blocks(page)
    hidden = _judge((element for *_, element in found), lambda e: e.furniture and e.closed or e.hash in templates and e.template_candidate())
    kept = [(block, text, element.article) for block, text, element in found if not hidden[element]]
    has_article = any(inside and not text.isspace() for _, text, inside in kept)
    lines: dict[int, list[str]] = {}
    for block, text, inside in kept:
        if inside or not has_article:
            lines.setdefault(block, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(pieces).split()) for pieces in lines.values())))


def extract_main_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Every subtree of a page is hashed with its tags, names and text. Subtrees
    found on at least ``least_pages`` different pages of a host, and on
    ``least_share`` of them or on 100, are that site's template and go: a notice
    of one section counts on a host of any size. The prose of an
    article is exempt, as copied articles and common sentences repeat too.
    Elements that name their role (menus, headers, footers, sidebars, notices,
    adverts, forms, comments) go on every page.

    Null, empty and text-free pages give an empty text. Pages without a host
    are judged together. Repeated rows are kept, and count once as evidence.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    keyed = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("body"))

    def subtrees(rows: Iterator[tuple]) -> Iterable[tuple]:
        for page, site, body in rows:
            hidden = _judge((element for *_, element in blocks(page.decode("utf-8", "replace"))), lambda e: e.furniture and e.closed)
            seen = {e.hash for e, gone in hidden.items() if e and not gone and e.template_candidate()}
            yield site, body, 0
            yield from ((site, body, found) for found in seen)

    found = map_texts(keyed, F.col("html"), [F.col("host"), F.col("body")], subtrees, "host string, body long, subtree long").distinct().checkpoint()
    counts = found.groupBy("host", "subtree").agg(F.count("*").alias("pages"))
    totals = counts.where("subtree = 0").select("host", F.col("pages").alias("total"))
    repeated = counts.where((F.col("subtree") != 0) & (F.col("pages") >= least_pages)).join(totals, "host").where(F.col("pages") >= F.least(F.col("total") * least_share, F.lit(ENOUGH_PAGES)))
    removed = found.join(repeated.select("host", "subtree"), ["host", "subtree"]).groupBy("host", "body").agg(F.collect_set("subtree").alias("subtrees")).checkpoint()

    def extract(rows: Iterator[tuple]) -> Iterable[tuple]:
        for page, page_id, url, templates in rows:
            text = main_text(page.decode("utf-8", "replace"), set(templates or ()))
            yield page_id, url, text, len(text)

    marked = keyed.join(broadcast_if_small(removed), ["host", "body"], "left")
    return map_texts(
        marked, F.col("html"), [F.col("page_id"), F.col("url"), F.col("subtrees")], extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
