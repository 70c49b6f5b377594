"""Article fields from page HTML: title, body text, authors, publication instant.

Every field is a Spark expression over one page, so extraction is a narrow
projection that runs wherever the page row is, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.dates import iso_instant
from quotelake.functions.html import (
    all_element_texts,
    attr,
    decode_entities,
    first_element_text,
    has_token,
    inner_text,
    squash_spaces,
    start_tags,
    strip_hidden,
    strip_tags,
)
from quotelake.functions.urls import url_path


def _first_meta_content(html: Column, attr_name: str, value: str) -> Column:
    """``content`` of the first meta tag whose ``attr_name`` equals ``value``."""
    metas = F.filter(start_tags(html, "meta"), lambda t: F.lower(attr(t, attr_name)) == value)
    return F.when(F.size(metas) > 0, attr(F.get(metas, 0), "content"))


def title(html: Column) -> Column:
    """Headline: og:title meta, else the first <title>, else the first <h1>, else ''."""
    clean = strip_hidden(html)
    og = _first_meta_content(clean, "property", "og:title")
    og = F.when(og.isNotNull(), squash_spaces(decode_entities(strip_tags(og))))
    t = first_element_text(clean, "title")
    h1 = first_element_text(clean, "h1")
    return F.coalesce(og, inner_text(t), inner_text(h1), F.lit(""))


def _author_names(candidate: Column) -> Column:
    """Split one author string: drop a leading 'By ', split on commas and ' and '."""
    c = F.regexp_replace(F.trim(decode_entities(candidate)), r"(?i)^by\s+", "")
    parts = F.split(c, r",|\s+and\s+")
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")


def authors(html: Column) -> Column:
    """Author names from author meta tags, then rel=author links; repeats removed."""
    clean = strip_hidden(html)
    metas = F.filter(start_tags(clean, "meta"), lambda t: F.lower(attr(t, "name")) == "author")
    meta_vals = F.filter(F.transform(metas, lambda t: attr(t, "content")), lambda v: v.isNotNull())
    anchors = F.regexp_extract_all(clean, F.lit(r"(?is)(<a\s[^>]*>)(.*?)</a\s*>"), 0)
    rel_links = F.filter(
        anchors,
        lambda a: has_token(F.lower(attr(F.regexp_extract(a, r"(?is)^(<a\s[^>]*>)", 1), "rel")), "author"),
    )
    link_texts = F.transform(
        rel_links, lambda a: squash_spaces(strip_tags(F.regexp_extract(a, r"(?is)^<a\s[^>]*>(.*?)</a\s*>$", 1)))
    )
    cands = F.concat(meta_vals, link_texts)
    names = F.flatten(F.transform(cands, _author_names))
    return F.coalesce(F.array_distinct(names), F.array().cast("array<string>"))


_URL_DATE_RE = r"/(?:([0-9]{4})/([0-9]{2})/([0-9]{2})|([0-9]{4})([0-9]{2})([0-9]{2}))/"


def _url_date(url: Column) -> Column:
    path = url_path(url)
    m = F.regexp_extract(path, _URL_DATE_RE, 0)
    digits = F.regexp_replace(m, r"[^0-9]", "")
    iso = F.concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2))
    return F.when(F.length(digits) == 8, iso_instant(iso))


def publish_candidates(html: Column, url: Column) -> Column:
    """Candidate instants in priority order, as (instant, source) structs."""
    meta = _first_meta_content(html, "property", "article:published_time")
    scripts = F.filter(
        F.regexp_extract_all(html, F.lit(r"(?is)<script\b([^>]*)>(.*?)</script\s*>"), 0),
        lambda s: F.lower(attr(F.regexp_extract(s, r"(?is)^(<script\b[^>]*>)", 1), "type")) == "application/ld+json",
    )
    ld = F.get(
        F.filter(
            F.transform(scripts, lambda s: F.regexp_extract(s, r"\"datePublished\"\s*:\s*\"([^\"]*)\"", 1)),
            lambda v: v != "",
        ),
        0,
    )
    time_tags = start_tags(strip_hidden(html), "time")
    time_dt = F.when(F.size(time_tags) > 0, attr(F.get(time_tags, 0), "datetime"))
    return F.array(
        F.struct(iso_instant(meta).alias("ts"), F.lit("meta").alias("source")),
        F.struct(iso_instant(ld).alias("ts"), F.lit("jsonld").alias("source")),
        F.struct(iso_instant(time_dt).alias("ts"), F.lit("time").alias("source")),
        F.struct(_url_date(url).alias("ts"), F.lit("url").alias("source")),
    )


def publish_info(html: Column, url: Column) -> Column:
    """First valid candidate: struct(ts, source), or a null struct."""
    return F.get(F.filter(publish_candidates(html, url), lambda c: c["ts"].isNotNull()), 0)


# Elements that carry page furniture rather than article text.
BOILERPLATE_TAGS = ("nav", "header", "footer", "aside", "h1", "form", "figure", "noscript", "button")
# Tags that start or end a block of text (paragraphs are often left unclosed).
BLOCK_TAGS = (
    "p", "div", "br", "li", "ul", "ol", "h2", "h3", "h4", "h5", "h6", "blockquote",
    "section", "table", "tr", "td", "th", "pre", "article", "main", "body", "dd", "dt",
)
LINK_DENSITY_MAX = 0.5


def body_text(html: Column) -> Column:
    """Main text: the <article>, else <main>, else <body>, without boilerplate.

    Furniture elements are removed (one that is never closed ends at the next
    tag), the rest is cut into blocks at opening and
    closing block tags, blocks that are mostly link text are dropped, and the
    remaining blocks are joined with a blank line.
    """
    clean = strip_hidden(html)
    region = F.coalesce(
        F.nullif(F.regexp_extract(clean, r"(?is)<article\b[^>]*>(.*?)(?:</article\s*>|$)", 1), F.lit("")),
        F.nullif(F.regexp_extract(clean, r"(?is)<main\b[^>]*>(.*?)(?:</main\s*>|$)", 1), F.lit("")),
        F.nullif(F.regexp_extract(clean, r"(?is)<body\b[^>]*>(.*?)(?:</body\s*>|$)", 1), F.lit("")),
        clean,
    )
    for tag in BOILERPLATE_TAGS:
        closed = rf"(?is)<{tag}\b[^>]*>(?:[^<]++|<(?!/?{tag}\b))*+</{tag}\s*>"
        region = F.regexp_replace(F.regexp_replace(region, closed, " "), rf"(?is)<{tag}\b[^>]*>[^<]*", " ")
    blocks = F.split(region, r"(?i)</?(?:" + "|".join(BLOCK_TAGS) + r")\b[^>]*>")
    scored = F.transform(
        blocks,
        lambda b: F.struct(
            inner_text(b).alias("text"),
            F.length(inner_text(F.array_join(all_element_texts(b, "a"), " "))).alias("link_chars"),
        ),
    )
    kept = F.filter(
        scored,
        lambda s: (s["text"] != "") & (s["link_chars"] <= F.length(s["text"]) * LINK_DENSITY_MAX),
    )
    return F.coalesce(F.array_join(F.transform(kept, lambda s: s["text"]), "\n\n"), F.lit(""))


def has_document(html: Column) -> Column:
    """True when the page has an <html> or <body> element."""
    return F.coalesce(F.regexp_like(html, F.lit(r"(?i)<(?:html|body)\b")), F.lit(False))
