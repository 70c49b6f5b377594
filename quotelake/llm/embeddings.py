"""Near-duplicate vectors by graph search: robust-pruned graphs on overlapping cluster shards, joined and searched across shards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.joins import broadcast_if_small
from quotelake.session import checkpoint_root

COSINE = 0.9
SHARD_ROWS = 500
OVERLAP = 3
CENTRE_ROWS = 20_000
DEGREE = 24
POOL = 64
SPREAD = 1.2
PAIRS_AT_ONCE = 100_000
GUESTS = 4000
AUDITED = 500


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosines(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines of every vector with its row of ``others``, a few rows at a time."""
    step = max(1, PAIRS_AT_ONCE // others.shape[1])
    return np.concatenate([np.einsum("nd,ncd->nc", v[i : i + step], v[others[i : i + step]]) for i in range(0, len(v), step)])


def robust_prune(v: np.ndarray) -> np.ndarray:
    """Up to 24 neighbours per vector, chosen from its nearest 64 and some distant ones.

    A candidate is passed over when a neighbour already chosen is much nearer
    to it, so the graph keeps edges in every direction. Free places point to
    the vector itself.
    """
    n, everyone = len(v), np.arange(len(v))
    near = min(POOL, n)
    pool = np.concatenate([np.argpartition(-(v[i : i + 512] @ v.T), near - 1, axis=1)[:, :near] for i in range(0, n, 512)])
    far = np.random.default_rng(n).integers(0, n, (n, 8))
    pool = np.concatenate([pool, far], axis=1)
    gap = 1 - _cosines(v, pool)
    order = np.argsort(gap, axis=1, kind="stable")
    pool, gap = np.take_along_axis(pool, order, 1), np.take_along_axis(gap, order, 1)
    alive = pool != everyone[:, None]
    graph = np.repeat(everyone[:, None], DEGREE, axis=1)
    for k in range(DEGREE):
        first = np.argmax(alive, axis=1)
        any_left = alive[everyone, first]
        chosen = np.where(any_left, pool[everyone, first], everyone)
        graph[:, k] = chosen
        hidden = SPREAD * (1 - np.einsum("nd,ncd->nc", v[chosen], v[pool])) <= gap
        alive &= ~(hidden & any_left[:, None]) & (pool != chosen[:, None])
    return graph


def linked(guests: np.ndarray, members: np.ndarray, cosine: float) -> np.ndarray:
    """Matrix that is true where a guest and a member are at least ``cosine`` alike."""
    return np.concatenate([guests[i : i + 1000] @ members.T >= cosine for i in range(0, len(guests), 1000)])


def lowest_linked(hits: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest label that every row and every column reaches over the true cells of ``hits``."""
    top = np.iinfo(np.int64).max
    blocks = [slice(i, i + 500) for i in range(0, len(rows), 500)]
    while True:
        before = rows, columns
        rows = np.minimum(rows, np.concatenate([np.where(hits[k], columns, top).min(axis=1) for k in blocks]))
        columns = np.minimum(columns, np.min([np.where(hits[k], rows[k, None], top).min(axis=0) for k in blocks], axis=0))
        if (rows == before[0]).all() and (columns == before[1]).all():
            return rows, columns


def _usable(embedding: str) -> Column:
    part = F.col(embedding)
    bad = F.exists(part, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(part.isNotNull() & ~bad & F.exists(part, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``. Equal vectors share one entry, whose links count for each.
    Centres drawn from at most 20,000 vectors shape the shards; every vector
    lives in the shard of its nearest centre and joins those of its 3 nearest
    for the build of their pruned graphs, whose neighbour lists are joined.

    A vector with a linked neighbour then searches the shards where such
    neighbours live. The neighbour lists of its hits lead it on to further
    shards, in rounds, until they name no new one. So a large group of near
    copies is searched whole, however many shards it fills. Links are verified,
    so none is wrong; some can be missed, see ``recall``.

    Vectors that are null, zero, of a length other than the commonest, or hold
    null or non-finite parts link with nothing, and nor do rows with a null id.
    Repeated rows count as further vectors.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", F.when(_usable("embedding") & F.col("vec_id").isNotNull(), F.xxhash64("embedding")).alias("node"))
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    width = nodes.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    nodes = nodes.where(F.size("embedding") == (width["width"] if width else 0)).checkpoint()
    shards = max(1, -(-nodes.count() // SHARD_ROWS))
    drawn = nodes.orderBy(F.xxhash64("node")).limit(min(shards, CENTRE_ROWS)).toPandas()
    centres = nodes.sparkSession.sparkContext.broadcast(unit_vectors(drawn["embedding"]) if len(drawn) else np.zeros((1, 1)))

    def deal(batches):
        for rows in batches:
            if len(rows):
                take = min(OVERLAP, len(centres.value))
                far = -(unit_vectors(rows["embedding"]) @ centres.value.T)
                closest = np.argpartition(far, take - 1, axis=1)[:, :take]
                closest = np.take_along_axis(closest, np.argsort(np.take_along_axis(far, closest, 1), axis=1), 1)
                yield rows.assign(home=closest[:, 0], shards=closest.tolist())

    dealt = nodes.mapInPandas(deal, "node long, embedding array<float>, copies long, home int, shards array<int>").checkpoint()

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids, homes, v = rows["node"].to_numpy(), rows["home"].to_numpy(), unit_vectors(rows["embedding"])
        graph = robust_prune(v)
        start, column = np.nonzero((_cosines(v, graph) >= cosine) & (graph != np.arange(len(v))[:, None]))
        end = graph[start, column]
        # Edges run both ways, so that every vector can be reached.
        doors = pd.DataFrame({"node": ids[np.concatenate([start, end])], "door": homes[np.concatenate([end, start])]})
        return doors.drop_duplicates()

    doors = dealt.select("node", "embedding", "home", F.explode("shards").alias("shard")).groupBy("shard").applyInPandas(build, "node long, door int")
    doors = doors.groupBy("node").agg(F.collect_set("door").alias("doors"))
    members = dealt.join(doors, "node").select("node", "embedding", "copies", "home", "shards", "doors").checkpoint()

    def find(members: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(guests):
            return pd.DataFrame({"node": [], "links": [], "root": [], "doors": []})
        ids, own = guests["guest"].to_numpy(), members["node"].to_numpy()
        hits = linked(unit_vectors(guests["vector"]), unit_vectors(members["embedding"]), cosine)
        order = np.argsort(own)
        place = order[np.minimum(np.searchsorted(own, ids, sorter=order), len(own) - 1)]
        at_home = np.flatnonzero(own[place] == ids)
        hits[at_home, place[at_home]] = False
        roots, own_roots = lowest_linked(hits, ids, own)
        names, door = np.unique(np.concatenate(members["doors"].to_list()), return_inverse=True)
        leads = np.zeros((len(own), len(names)), np.float32)
        leads[np.repeat(np.arange(len(own)), members["doors"].map(len)), door] = 1
        ahead = [
            np.setdiff1d(names[np.flatnonzero(reached)], seen)
            for i in range(0, len(ids), 500) for reached, seen in zip(hits[i : i + 500].astype(np.float32) @ leads, guests["seen"].iloc[i : i + 500])
        ]
        found = pd.DataFrame({"node": ids, "links": (hits @ members["copies"].to_numpy(np.float64)).astype(np.int64), "root": roots, "doors": ahead})
        return pd.concat([found, pd.DataFrame({"node": own, "links": 0, "root": own_roots, "doors": [[]] * len(own)})[hits.any(axis=0)]])

    searching = members.select(F.col("node").alias("guest"), F.col("embedding").alias("vector"), F.array_union("shards", "doors").alias("fresh")).withColumn("seen", F.col("fresh"))
    found = None
    while True:
        visits = searching.select("guest", "vector", "seen", F.explode("fresh").alias("shard"))
        # A shard with very many guests is searched by several tasks.
        parts = visits.groupBy("shard").agg(F.ceil(F.count("*") / GUESTS).cast("int").alias("parts")).checkpoint()
        guests = visits.join(broadcast_if_small(parts), "shard").withColumn("part", F.pmod(F.xxhash64("guest"), "parts").cast("int"))
        hosts = members.withColumnRenamed("home", "shard").join(broadcast_if_small(parts), "shard").select(
            "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "node", "embedding", "copies", "doors"
        )
        more = hosts.groupBy("shard", "part").cogroup(guests.drop("parts").groupBy("shard", "part")).applyInPandas(
            find, "node long, links long, root long, doors array<int>"
        ).checkpoint()
        found = more if found is None else found.unionByName(more)
        ahead = more.where(F.size("doors") > 0).groupBy(F.col("node").alias("guest")).agg(F.array_distinct(F.flatten(F.collect_list("doors"))).alias("fresh"))
        searching = searching.drop("fresh").join(ahead, "guest").withColumn("seen", F.concat("seen", "fresh")).checkpoint()
        if searching.isEmpty():
            break

    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        rows.where("node is not null").groupBy("node").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .join(nodes.select("node"), "node").join(links, "node", "left").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    firsts = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = classes.join(firsts, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    result = rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def recall(vectors: DataFrame, links: DataFrame, cosine: float = COSINE, audited: int = AUDITED) -> float:
    """The share of true links that ``links``, a result of ``link_vectors(vectors)``, holds.

    Two sets of vectors are compared with all others by brute force: ``audited``
    drawn by hash, and as many of those in the largest components, so that large
    groups of near copies are among them. Ids must be unique.
    """
    sizes = links.groupBy("component_id").agg(F.count("*").alias("size"))
    ranked = links.join(sizes, "component_id").select("vec_id", "n_links", "size")
    drawn = ranked.orderBy(F.xxhash64("vec_id")).limit(audited).union(ranked.orderBy(F.desc("size"), F.xxhash64("vec_id")).limit(audited)).distinct()
    usable = vectors.where(_usable("embedding") & F.col("vec_id").isNotNull())
    queries = usable.join(F.broadcast(drawn), "vec_id").select("vec_id", "embedding", "n_links").toPandas()
    if not len(queries):
        return 1.0
    width = queries["embedding"].map(len).mode()[0]
    queries = queries[queries["embedding"].map(len) == width]
    sent = vectors.sparkSession.sparkContext.broadcast(unit_vectors(queries["embedding"]))

    def count(batches):
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"true": [int(linked(unit_vectors(rows["embedding"]), sent.value, cosine).sum())]})

    true = usable.where(F.size("embedding") == int(width)).select("embedding").mapInPandas(count, "true long").agg(F.sum("true")).first()[0] - len(queries)
    return float(queries["n_links"].sum() / true) if true else 1.0


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of every row of ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
