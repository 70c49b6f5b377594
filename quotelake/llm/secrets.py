"""Secret scans: candidate strings in texts, and a random forest that removes the false positives."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 16
LEAST_NAMED = 4
NAME = r"""[A-Za-z][A-Za-z0-9_.-]{0,80}["']?[=:]+"""
VALUE = r"""[^"'<>(){}\[\],;]"""
DICTIONARY_WORDS = 2000
TRAINING_ROWS = 20_000
WORD_BUCKETS = 32
THRESHOLD = 0.5


def find_candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, word_no, name, value, before, after)`` for every string in ``docs(doc_id, text)`` that may be a secret.

    A candidate has at least 16 characters without white space or quotes, or 4
    where a name is assigned to it, a digit and a letter among them. A word such
    as compact JSON can hold several. ``name`` is what an assignment such as
    ``name=value`` or ``name: value`` calls it, ``before`` and ``after`` are the two
    words on either side. Null and empty texts have none; repeated rows repeat theirs.
    """
    words = F.split("text", r"[\x20\x09-\x0D]+")
    near = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    sized = lambda w, i: (F.length(w) >= LEAST_LENGTH) | w.rlike("[=:]") | near(i - 1).rlike("[=:]$")
    place = F.array_compact(F.transform("words", lambda w, i: F.when(w.rlike("[0-9]") & w.rlike("[A-Za-z]") & sized(w, i), i)))
    assigned = lambda i: F.regexp_extract(F.when(near(i - 1).rlike("^[=:]+$"), F.concat(near(i - 2), near(i - 1))).otherwise(near(i - 1)), f"({NAME})$", 1)
    # The parameters of a link are assignments of their own.
    word = F.regexp_replace("word", r"[?&](?=[A-Za-z][A-Za-z0-9_.-]{0,80}=)", ";")
    every = F.regexp_extract_all(word, F.lit(f"""{NAME}["'(]*{VALUE}{{{LEAST_NAMED},}}|{VALUE}{{{LEAST_LENGTH},}}"""), F.lit(0))
    parts = f"""^(?:([A-Za-z][A-Za-z0-9_.-]{{0,80}})["']?[=:]+)?["'(]*({VALUE}{{{LEAST_NAMED},}})$"""
    found = docs.select("doc_id", words.alias("words")).select(
        "doc_id",
        F.inline(F.transform(place, lambda i: F.struct(
            i.alias("word_no"), F.concat(assigned(i), F.get("words", i)).alias("word"),
            F.concat_ws(" ", near(i - 2), near(i - 1)).alias("before"), F.concat_ws(" ", near(i + 1), near(i + 2)).alias("after"),
        ))),
    )
    return found.withColumn("word", F.explode(every)).select(
        "doc_id", "word_no", F.regexp_extract("word", parts, 1).alias("name"), F.regexp_extract("word", parts, 2).alias("value"), "before", "after"
    ).where("value rlike '[0-9]' and value rlike '[A-Za-z]'")


def common_words(findings: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The words seen most often beside candidates, in all documents: a dictionary of ordinary language."""
    beside = F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"(\p{L}{3,})"), 1)
    counts = findings.select(F.explode(beside).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def features(dictionary: list[str]) -> Column:
    """What the forest sees of a finding: its length, character transitions, dictionary coverage, path and neighbours."""
    value = F.col("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    size = F.length(value).cast("double")
    runs = F.regexp_extract_all(F.lower(value), F.lit(r"(\p{L}{3,})"), 1)
    known = F.filter(runs, lambda w: F.array_contains(F.lit(dictionary) if dictionary else F.array().cast("array<string>"), w))
    covered = F.aggregate(known, F.lit(0), lambda total, w: total + F.length(w))
    beside = F.regexp_extract_all(F.lower(F.concat_ws(" ", "name", "before", "after")), F.lit(r"(\p{L}{2,})"), 1)
    buckets = F.transform(beside, lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_BUCKETS)))
    numbers = [
        size, count("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])") / size, count("[a-z](?=[A-Z])|[A-Z](?=[a-z])") / size,
        count("[0-9]") / size, count(r"[^A-Za-z0-9]") / size, covered / size, count(r"[/\\]"), count(r"\.[a-z]{2,4}(?![a-z])"), count("@"),
        (F.length("name") > 0).cast("double"),
    ]
    return array_to_vector(F.concat(F.array(*numbers), F.transform(
        F.sequence(F.lit(0), F.lit(WORD_BUCKETS - 1)), lambda k: F.array_contains(buckets, k.cast("long")).cast("double")
    )))


def score_findings(findings: DataFrame, labelled: DataFrame, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """``findings`` with ``score``, the chance that each is a real secret.

    ``labelled`` holds findings with a ``label`` (1 secret, 0 not); at most
    ``most_rows``, in hash order, train the forest. With labels of one kind
    only, every score is that label; without any it is 0.5.
    """
    sample = labelled.where("label is not null").orderBy(F.xxhash64("value", "before", "after"), "doc_id", "word_no").limit(most_rows)
    dictionary = common_words(findings)
    training = sample.select(features(dictionary).alias("features"), F.col("label").cast("double").alias("label")).persist()
    low, high = training.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return findings.withColumn("score", F.lit(0.5 if low is None else low))
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=7).fit(training)
    training.unpersist()
    scored = forest.transform(findings.withColumn("features", features(dictionary)))
    return scored.select(*findings.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The candidates in ``docs`` that the forest takes for real secrets."""
    return score_findings(find_candidates(docs), labelled).where(F.col("score") >= threshold)
