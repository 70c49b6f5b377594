"""What each quality filter removes at each place in each order of the filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.joins import saved

FILTERS = "ABCDE"

# Extends every order of filters by each letter it lacks. ``before`` holds the bits of the
# filters applied so far, ``bit`` that of the newest. Joining the mask cells tells
# what the newest filter does to the documents whose failed filters are ``mask``.
STEPS_SQL = """
WITH RECURSIVE filters AS (
  SELECT substr({letters}, id + 1, 1) AS letter, 1 << id AS bit FROM (SELECT CAST(id AS INT) AS id FROM range({n}))
), masks AS (
  SELECT CAST(id AS INT) AS mask FROM range(1 << {n})
), steps AS (
  SELECT '' AS applied, 0 AS before, 0 AS bit, mask, false AS removed FROM masks
  UNION ALL
  SELECT concat(applied, letter), before | steps.bit, filters.bit, mask, mask & (before | steps.bit) = 0 AND mask & filters.bit <> 0
  FROM steps JOIN filters ON (before | steps.bit) & filters.bit = 0
)
SELECT applied, mask, removed, mask & (before | bit) = 0 AS kept, mask & bit <> 0 AND NOT removed AS redundant, mask = bit AS only_here
FROM steps WHERE applied <> ''
"""

REPORT_SQL = """
WITH metrics AS (
  SELECT part, applied, sum(if(kept, docs, 0)) AS kept, sum(if(removed, docs, 0)) AS removed, sum(if(redundant, docs, 0)) AS redundant,
    sum(if(only_here, docs, 0)) AS unique_fails, sum(if(removed, good, 0)) AS good_lost, sum(if(removed, toxic, 0)) AS toxic_lost
  FROM {cells} JOIN {steps} USING (mask) GROUP BY part, applied
), orders AS (
  SELECT DISTINCT applied AS filter_order, explode(sequence(1, {n})) AS step FROM {steps} WHERE length(applied) = {n}
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  sum(removed) OVER (PARTITION BY part, right(applied, 1)) AS shapley
FROM orders JOIN metrics ON applied = left(filter_order, step)
"""


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: short, repetitive, shouting, symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    tests = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, docs, good, toxic)``: how many documents of each language fail the same filters.

    The last filter rejects a text that a smaller ``doc_id`` has too. Texts are
    compared by SHA-256. A row without id neither is a copy nor has copies.
    Null texts count as empty and null languages as ``''``; a document with
    several labels is good or toxic if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")))
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (
        # Ids are spread evenly, however many documents share a text.
        rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
        .groupBy("part", (F.col("mask") + F.when(copied, 1 << len(FILTERS) - 1).otherwise(0)).alias("mask"))
        .agg(F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )


def audit_filters(cells: DataFrame, letters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``cells(part, mask, docs, good, toxic)`` counts documents by the filters they
    fail; bit ``i`` of ``mask`` stands for letter ``i``. The orders are listed by
    recursion over masks alone, so that work does not grow with parts or rows.
    """
    spark, n = cells.sparkSession, len(letters)
    steps = saved(spark.sql(STEPS_SQL, letters=letters, n=n))
    return spark.sql(REPORT_SQL, cells=cells, steps=steps, n=n)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of five filters over ``documents``, with what they cost in good texts and save in toxic ones."""
    return audit_filters(mask_cells(*(spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))))
