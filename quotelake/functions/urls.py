"""Column expressions for URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_RE = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"


def url_host(url: Column) -> Column:
    """Lower-case host without user info or port; null without a scheme or when unparsable."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def url_path(url: Column) -> Column:
    """The path part of an absolute URL ('' when it has none)."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def without_query(url: Column) -> Column:
    """The URL with its query string and fragment removed."""
    return F.regexp_replace(url, r"[?#].*$", "")


def is_ipv4(host: Column) -> Column:
    return F.coalesce(F.regexp_like(host, F.lit(IPV4_RE)), F.lit(False))


def form_encode(text: Column) -> Column:
    """Percent-encode as a form value: space to '+', unreserved kept, other bytes %XX."""
    return F.url_encode(text)
