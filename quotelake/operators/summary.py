"""Extractive summaries (after Luhn 1958 and Edmundson 1969), one row at a time.

Sentences end at '.', '!' or '?' followed by white space, or at a line break,
so prices such as 1.0845 stay inside their sentence. Keywords are the text's
ten most frequent non-stopwords (ties alphabetical). A sentence scores 1 per
distinct keyword it holds, 2 per distinct non-stopword shared with the title,
and 2 for being first. The best five (earlier wins ties) are kept in text
order and joined by newlines. Scores are integers, so results are exact and
repeatable.

Word counting sorts the word array and measures runs, so the cost is
O(n log n) per text and needs no shuffle. Per-sentence work receives every
array it needs as an argument of ``zip_with`` or ``arrays_zip``: a column
referenced once inside a lambda would be inlined by the optimizer and rebuilt
for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common English function words ignored when scoring.
STOPWORDS = (
    "a about above after again against all am an and any are as at be because been before "
    "being below between both but by can could did do does doing down during each few for "
    "from further had has have having he her here hers herself him himself his how i if in "
    "into is it its itself just me more most my myself no nor not now of off on once only or "
    "other our ours ourselves out over own same she should so some such than that the their "
    "theirs them themselves then there these they this those through to too under until up "
    "very was we were what when where which while who whom why will with would you your "
    "yours yourself yourselves said says also new one two"
).split()

SENTENCE_SPLIT = r"(?<=[.!?])\s+|\n+"
WORD_RE = r"\p{L}+"
MAX_SENTENCES = 5
N_KEYWORDS = 10


def _content_words(text: Column) -> Column:
    stop = F.lit(sorted(set(STOPWORDS)))
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_RE), 0)
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


def sentences(text: Column) -> Column:
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_SPLIT), lambda s: F.trim(s))
    return F.filter(parts, lambda s: s != "")


def _one_to(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def with_summary(df: DataFrame, text_col: str = "text", title_col: str = "title",
                 out_col: str = "summary", max_sentences: int = MAX_SENTENCES,
                 n_keywords: int = N_KEYWORDS) -> DataFrame:
    """Add ``out_col``: a summary of at most ``max_sentences`` sentences ('' without text)."""
    s = df.withColumns({
        "_sents": sentences(F.col(text_col)),
        "_w": F.array_sort(_content_words(F.coalesce(F.col(text_col), F.lit("")))),
        "_tw": F.array_distinct(_content_words(F.coalesce(F.col(title_col), F.lit("")))),
    })
    w = F.col("_w")
    s = s.withColumn(
        "_starts",
        F.filter(_one_to(F.size(w)),
                 lambda i: (i == 1) | (F.element_at(w, i) != F.element_at(w, F.greatest(i - 1, F.lit(1))))),
    )
    st, n = F.col("_starts"), F.size(w)
    s = s.withColumn(
        "_runs",
        F.transform(
            _one_to(F.size(st)),
            lambda j: F.struct(
                (F.element_at(st, j) - F.coalesce(F.get(st, j), n + 1)).alias("neg_count"),
                F.element_at(w, F.element_at(st, j)).alias("word"),
            ),
        ),
    )
    s = s.withColumn("_kw", F.transform(F.slice(F.array_sort("_runs"), 1, n_keywords), lambda r: r["word"]))
    s = s.withColumn("_sw", F.transform("_sents", lambda x: F.array_distinct(_content_words(x))))
    n_sents = F.size("_sents")
    s = s.withColumn(
        "_score",
        F.zip_with(
            "_sw", F.array_repeat(F.struct(F.col("_kw").alias("kw"), F.col("_tw").alias("tw")), n_sents),
            lambda sw, k: F.size(F.array_intersect(sw, k["kw"])) + 2 * F.size(F.array_intersect(sw, k["tw"])),
        ),
    )
    ranked = F.transform("_score", lambda x, i: F.struct((-(x + F.when(i == 0, 2).otherwise(0))).alias("neg"), i.alias("i")))
    s = s.withColumn("_top", F.transform(F.slice(F.array_sort(ranked), 1, max_sentences), lambda r: r["i"]))
    idx = F.when(n_sents > 0, F.sequence(F.lit(0), n_sents - 1)).otherwise(F.array().cast("array<int>"))
    z = F.arrays_zip(F.col("_sents").alias("s"), idx.alias("i"), F.array_repeat(F.col("_top"), n_sents).alias("top"))
    kept = F.filter(z, lambda e: F.array_contains(e["top"], e["i"]))
    out = F.coalesce(F.array_join(F.transform(kept, lambda e: e["s"]), "\n"), F.lit(""))
    return s.withColumn(out_col, out).drop(
        "_sents", "_w", "_tw", "_starts", "_runs", "_kw", "_sw", "_score", "_top"
    )
