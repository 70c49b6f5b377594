"""Publisher domains: the label directly left of the longest public suffix.

The suffix list is reference data with a fixed, small size (the public list
has about ten thousand entries, none longer than a few labels). It is checked
once: with at most ``BROADCAST_LIMIT`` rows it is broadcast, and each row's
candidate suffixes of 1..K trailing labels are looked up by equi-joins that
stay map-side; above the limit the same joins shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.urls import is_ipv4, url_host

BROADCAST_LIMIT = 200_000


def _suffix_shape(suffixes: DataFrame) -> tuple[int, int]:
    row = suffixes.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size(F.split(F.col("suffix"), r"\."))).alias("k"),
    ).first()
    return int(row["n"] or 0), int(row["k"] or 0)


def with_domain(df: DataFrame, suffixes: DataFrame, url_col: str = "url",
                host_col: str = "host", domain_col: str = "domain") -> DataFrame:
    """Add ``host`` (lower case, no user info or port) and ``domain``.

    An IPv4 host is its own domain; with no matching suffix the last label is
    taken as the suffix; a one-label host is its own domain; a URL without a
    scheme or that cannot be parsed gets host null and domain ''.
    """
    n_suffixes, max_labels = _suffix_shape(suffixes)
    sfx = suffixes.select(F.lower(F.trim("suffix")).alias("_sfx")).distinct()
    if n_suffixes <= BROADCAST_LIMIT:
        sfx = F.broadcast(sfx)
    out = df.withColumn(host_col, url_host(F.col(url_col))).withColumn(
        "_labels", F.split(F.col(host_col), r"\.")
    )
    n = F.size("_labels")
    matched = F.lit(None).cast("int")
    for k in range(1, max_labels + 1):
        cand = F.when(n > k, F.array_join(F.slice("_labels", n - k + 1, F.lit(k)), "."))
        hit = sfx.withColumnRenamed("_sfx", f"_s{k}")
        out = out.withColumn(f"_c{k}", cand).join(hit, F.col(f"_c{k}") == F.col(f"_s{k}"), "left")
        matched = F.when(F.col(f"_s{k}").isNotNull(), F.lit(k)).otherwise(matched)
    k_len = F.coalesce(matched, F.lit(1))
    label = F.when(n > k_len, F.element_at("_labels", (n - k_len).cast("int")))
    domain = (
        F.when(F.col(host_col).isNull() | (F.col(host_col) == ""), F.lit(""))
        .when(is_ipv4(F.col(host_col)), F.col(host_col))
        .when(n == 1, F.col(host_col))
        .otherwise(F.coalesce(label, F.col(host_col)))
    )
    drop = ["_labels"] + [f"_c{k}" for k in range(1, max_labels + 1)] + [
        f"_s{k}" for k in range(1, max_labels + 1)
    ]
    return out.withColumn(domain_col, domain).drop(*drop)


def url_domains(urls: DataFrame, suffixes: DataFrame, url_col: str = "url") -> DataFrame:
    """One row per distinct URL with its host and domain."""
    return with_domain(urls.select(url_col).distinct(), suffixes, url_col).select(
        url_col, "host", "domain"
    )
