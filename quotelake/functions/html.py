"""Column expressions for untidy HTML.

Everything here is a built-in Spark expression (regex and array functions), so
it runs inside the JVM on every row without Python. Regexes use possessive or
lazy single-character repetition so that Java's matcher stays linear on long
pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, scripts and styles hold no visible text (an unclosed one runs to the end).
HIDDEN_RE = (
    r"(?is)<!--.*?-->"
    r"|<script\b[^>]*>.*?(?:</script\s*>|$)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|$)"
)

# Named character references decoded besides the numeric forms, with their
# standard HTML values. '&amp;' is decoded last so '&amp;lt;' stays '&lt;'.
NAMED_ENTITIES = [
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&nbsp;", " "),
    ("&copy;", "©"),
    ("&reg;", "®"),
    ("&trade;", "™"),
    ("&middot;", "·"),
    ("&hellip;", "…"),
    ("&ndash;", "–"),
    ("&mdash;", "—"),
    ("&lsquo;", "‘"),
    ("&rsquo;", "’"),
    ("&ldquo;", "“"),
    ("&rdquo;", "”"),
    ("&laquo;", "«"),
    ("&raquo;", "»"),
    ("&euro;", "€"),
    ("&pound;", "£"),
    ("&yen;", "¥"),
    ("&cent;", "¢"),
    ("&deg;", "°"),
    ("&times;", "×"),
]


def strip_hidden(html: Column) -> Column:
    """Remove comments, scripts and styles."""
    return F.regexp_replace(html, HIDDEN_RE, " ")


def _code_point(n: Column) -> Column:
    """The one-character string for a code point (UTF-32 big-endian bytes)."""
    return F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")


def decode_entities(text: Column) -> Column:
    """Decode numeric (``&#39;``, ``&#x27;``) and common named references, each once.

    The text is cut into references and the runs between them, so what one
    reference decodes to is never read as another. References to no character
    (out of range or a surrogate) and unknown names stay as written.
    """
    named = F.create_map(*(F.lit(x) for pair in [*NAMED_ENTITIES, ("&amp;", "&")] for x in pair))

    def decode(part: Column) -> Column:
        digits = F.regexp_extract(part, r"^&#[xX]?([0-9a-fA-F]+);$", 1)
        code = F.when(part.rlike("^&#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("int")
        known = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        return F.when(part.startswith("&#"), F.when(known, _code_point(code)).otherwise(part)).otherwise(
            F.coalesce(F.try_element_at(named, part), part)
        )

    parts = F.regexp_extract_all(text, F.lit(r"(&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);|[^&]++|&)"), 1)
    return F.when(text.contains("&"), F.array_join(F.transform(parts, decode), "")).otherwise(text)


def strip_tags(fragment: Column) -> Column:
    """Drop every tag, keeping the text between them."""
    return F.regexp_replace(fragment, r"<[^>]*>", "")


def squash_spaces(text: Column) -> Column:
    """Collapse runs of white space into one space and trim."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def inner_text(fragment: Column) -> Column:
    """Visible text of a fragment: tags removed, entities decoded, spaces collapsed."""
    return squash_spaces(decode_entities(strip_tags(fragment)))


def start_tags(html: Column, tag: str) -> Column:
    """All start tags of one element name, in document order (as strings)."""
    return F.regexp_extract_all(html, F.lit(rf"(?i)<{tag}(?:\s[^>]*)?>"), 0)


def attr(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in a start tag; null when absent.

    Accepts double, single or no quotes and any attribute order. The value is
    returned raw (entities not decoded).
    """
    raw = F.regexp_extract(
        tag, rf"(?i)[\s\"']{name}\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", 1
    )
    quoted = raw.startswith('"') | raw.startswith("'")
    unquoted = F.when(quoted, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)
    return F.when(raw == "", F.lit(None).cast("string")).otherwise(unquoted)


def has_token(value: Column, token: str) -> Column:
    """True when a space-separated attribute value contains ``token`` exactly."""
    return F.coalesce(F.array_contains(F.split(F.trim(value), r"\s+"), token), F.lit(False))


def first_element_text(html: Column, tag: str) -> Column:
    """Inner HTML of the first closed element ``tag``; null when there is none."""
    inner = F.regexp_extract(html, rf"(?is)<{tag}(?:\s[^>]*)?>(.*?)</{tag}\s*>", 1)
    found = F.regexp_like(html, F.lit(rf"(?is)<{tag}(?:\s[^>]*)?>.*?</{tag}\s*>"))
    return F.when(found, inner)


def all_element_texts(html: Column, tag: str) -> Column:
    """Inner HTML of every closed element ``tag``, in document order."""
    return F.regexp_extract_all(html, F.lit(rf"(?is)<{tag}(?:\s[^>]*)?>(.*?)</{tag}\s*>"), 1)
