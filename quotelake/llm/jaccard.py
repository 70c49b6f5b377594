"""N-gram Jaccard join by vertical partitioning: near-duplicate documents by shared word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.buckets import link_in_buckets
from quotelake.llm.joins import broadcast_if_small
from quotelake.llm.text import distinct, map_texts, mix, ngrams, word_ids
from quotelake.session import checkpoint_root

FRAGMENTS = 8


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles; fewer words count as one whole sequence."""
    words = word_ids(text.lower())
    if 0 < len(words) < n:
        return mix(ngrams(words, len(words)) + np.uint64(len(words)))
    return distinct(ngrams(words, n))


def parity_bits(found: np.ndarray) -> np.ndarray:
    """2048 bits, each telling whether an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their bits differ, which
    rules most unlike pairs out without looking at the sets.
    """
    return np.packbits(np.bincount((found & np.uint64(2047)).astype(np.int64), minlength=2048) & 1).view(np.int64)


def fragment_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of fragments of the sorted set ``found``; sets that overlap by ``percent`` have one in common.

    Sizes fall into classes. For the sets up to the top size of a class, the
    global order is cut into more fragments than two linked sets can differ in,
    so at least one fragment is the same in both. A set also takes part in the
    next class if a larger set there could be linked to it.

    A set that can differ from its partners in ``apart`` fragments only needs
    ``apart + 1`` of them, chosen in an order that is the same for all sets:
    fullest first, since unlike sets seldom share those. If no more than
    ``apart`` are filled, its smallest hashes count as well: as many as leave
    too few for an overlap of ``percent``.
    """
    size, low, top, number = len(found), 0, 1, 0
    while top < size:
        low, top, number = top, max(top + 1, top * 10_000 // percent**2), number + 1
    keys = []
    while size and size * 100 >= percent * (low + 1):
        differ = 2 * top * (100 - percent) // (100 + percent)
        apart = (size + min(top, size * 100 // percent)) * (100 - percent) // (100 + percent)
        count = differ + 1 + (differ + 31) // 32
        part = ((found >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        salt = lambda parts: mix(parts + np.uint64(number << 40))
        hashes = mix(np.add.reduceat(mix(found), starts) + salt(part[starts]))
        if len(starts) > apart + 1:
            room = np.maximum(0, 15 - np.diff(starts, append=size)).astype(np.uint64)
            hashes = hashes[np.argpartition((room << np.uint64(60)) + (hashes >> np.uint64(4)), apart)[: apart + 1]]
        keys.append(hashes)
        if len(starts) <= apart:
            keys.append(mix(found[: size * (100 - percent) // 100 + 1] + salt(np.array([count], np.uint64))))
        low, top, number = top, max(top + 1, top * 10_000 // percent**2), number + 1
    return np.concatenate(keys) if keys else found


def _may_overlap(longs: int, percent: int) -> Column:
    """Whether sizes ``na``, ``nb`` and so many ``longs`` of ``bitsa``, ``bitsb`` leave an overlap of ``percent`` possible."""
    differ = sum(F.bit_count(F.get("bitsa", k).bitwiseXOR(F.get("bitsb", k))) for k in range(longs))
    most = (F.col("na") + F.col("nb") - differ) / 2
    return (F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent) & (most * 100 >= (F.col("na") + F.col("nb") - most) * percent)


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents whose sets of ``n``-word shingles overlap by at least ``percent``
    of their union are linked; ``component_id`` is the smallest id reached over
    links. Documents with equal sets share one entry throughout, so copies cost
    nothing further.

    Shingles follow one global order, that of their hashes, which is cut into
    fragments. Linked sets have at least one small fragment in common, which
    makes them a candidate pair; sharing a passage seldom does. The overlap of a
    pair is then counted over wider fragments and summed; a pair that can no
    longer share enough after the first is not followed through the others.

    A text that is null or without words has 0 shingles and is its own
    component. Rows with a null id take part but lend no id: their component is
    null unless a linked row has an id. Repeated rows are kept.
    """
    checkpoint_root(docs.sparkSession)

    def profile(rows: Iterator[tuple]) -> Iterable[tuple]:
        for text, doc_id in rows:
            found = shingles(text, n)
            yield doc_id, len(found), xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63, fragment_keys(found, percent).view(np.int64), parity_bits(found)

    profiles = map_texts(
        docs, F.col("text"), [F.col("doc_id")], profile, "doc_id long, n_shingles long, node long, keys array<long>, bits array<long>"
    ).checkpoint()
    sizes = profiles.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"), F.min("bits").alias("bits"), F.count("*").alias("rows")
    ).checkpoint()
    repeated = sizes.where("rows > 1").select("node", F.col("doc_id").alias("kept"))
    single = profiles.where("n_shingles > 0").join(broadcast_if_small(repeated), "node", "left").where(
        F.col("kept").isNull() | (F.col("kept") == F.col("doc_id"))
    )
    postings = single.select(F.explode("keys").alias("bucket"), "node")

    # 256 bits rule most pairs that only share a passage out as soon as they meet, the wide bits most others.
    folded = [reduce(Column.bitwiseXOR, (F.get("bits", k) for k in range(i, 32, 4))) for i in range(4)]
    rough = sizes.select("node", F.col("size").alias("n"), F.array(*folded).alias("bits"))

    def overlap_enough(pairs: DataFrame) -> DataFrame:
        of = lambda c: sizes.select(F.col("node").alias(c), F.col("size").alias(f"n{c}"), F.col("bits").alias(f"bits{c}"))
        close = pairs.join(of("a"), "a").join(of("b"), "b").where(_may_overlap(32, percent)).select("a", "b", "na", "nb").checkpoint()
        nodes = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = nodes.join(sizes, "node").select("doc_id").distinct().checkpoint()

        texts = docs.join(broadcast_if_small(wanted), "doc_id", "left_semi")

        def counted(pairs: DataFrame, parts: range) -> DataFrame:
            """``pairs`` with ``both`` raised by what they share in ``parts``, and their sizes lowered by those parts."""

            def cut(rows: Iterator[tuple]) -> Iterable[tuple]:
                edges = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS)
                for (text,) in rows:
                    found = shingles(text, n)
                    node = xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63
                    pieces = np.split(found, np.searchsorted(found, edges))
                    for part in parts:
                        yield node, part, pieces[part].view(np.int64)

            # Cut anew for each side of the join: that costs less than keeping all sets on disk.
            pieces = map_texts(texts, F.col("text"), [], cut, "node long, part int, piece array<long>")
            left = pieces.select(F.col("node").alias("a"), "part", F.col("piece").alias("pa"))
            right = pieces.select(F.col("node").alias("b"), "part", F.col("piece").alias("pb"))
            partial = pairs.join(left, "a").join(right, ["b", "part"]).select(
                "a", "b", "na", "nb", "resta", "restb", "both", "part",
                F.size("pa").alias("sa"), F.size("pb").alias("sb"), F.size(F.array_intersect("pa", "pb")).alias("more"),
            ).dropDuplicates(["a", "b", "part"])
            return partial.groupBy("a", "b", "na", "nb").agg(
                (F.first("resta") - F.sum("sa")).alias("resta"), (F.first("restb") - F.sum("sb")).alias("restb"),
                (F.first("both") + F.sum("more")).alias("both"),
            )

        # What the first fragment leaves possible rules out most pairs that only share a passage.
        most = F.col("both") + F.least("resta", "restb")
        enough = most * 100 >= (F.col("na") + F.col("nb") - most) * percent
        start = close.select("*", F.col("na").alias("resta"), F.col("nb").alias("restb"), F.lit(0).alias("both"))
        left_over = counted(start, range(1)).where(enough).checkpoint()
        return counted(left_over, range(1, FRAGMENTS)).where(enough).select("a", "b")

    parts = link_in_buckets(postings, rough, _may_overlap(4, percent), overlap_enough)
    classes = sizes.join(parts, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    first_ids = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labelled = classes.join(first_ids, "component").select("node", "component_id")
    return profiles.join(labelled, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents``: four-word shingles, Jaccard 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), n=4, percent=85)


def keep_one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest id of each component stays.

    Rows with a null id stay. Of rows that repeat one id, all stay or none.
    """
    gone = near_duplicates(docs, n, percent).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
