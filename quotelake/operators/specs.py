"""Job specs: parse, validate, and expand into days, queries and search requests.

A job spec is a JSON file naming a currency pair, its search terms, a start
date, an optional end date and a number of result pages. Two range rules
apply: a job covers ``[start, end)`` (end excluded), while a one-day query's
date list includes its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.dates import ymd_date
from quotelake.functions.urls import form_encode

# Keys of a job-spec file, exactly as written in the files.
PAIR_KEY = "currency pair"
TERMS_KEY = "search terms"
START_KEY = "start year, month, day"
END_KEY = "end year, month, day"
PAGES_KEY = "number of pages"

SPEC_SCHEMA = T.StructType([
    T.StructField(PAIR_KEY, T.StringType()),
    T.StructField(TERMS_KEY, T.ArrayType(T.StringType())),
    T.StructField(START_KEY, T.ArrayType(T.IntegerType())),
    T.StructField(END_KEY, T.ArrayType(T.IntegerType())),
    T.StructField(PAGES_KEY, T.IntegerType()),
])

DEFAULT_AS_OF = dt.date(2024, 9, 30)
SEARCH_BASE = "https://search.example/search"
RESULTS_PER_PAGE = 10

REASONS = ("unparsable", "no_pair", "no_terms", "bad_date", "end_before_start", "no_pages")


def _date_of(parts: Column) -> Column:
    ok = parts.isNotNull() & (F.size(parts) == 3)
    return F.when(ok, ymd_date(parts[0], parts[1], parts[2]))


def parse_specs(job_specs: DataFrame) -> DataFrame:
    """One typed row per spec file, with ``valid`` and the first failing ``reason``.

    The spec schema is declared, so a null end date stays a date and a field of
    the wrong type reads as null.
    """
    parsed = F.from_json("spec_json", SPEC_SCHEMA, {"mode": "PERMISSIVE"})
    ok_json = F.json_object_keys("spec_json").isNotNull()
    s = job_specs.select(
        "spec_id", "file_name",
        F.when(ok_json, parsed).alias("s"),
        ok_json.alias("parses"),
    )
    end_parts = F.col("s").getField(END_KEY)
    typed = s.select(
        "spec_id", "file_name", "parses",
        F.upper(F.trim(F.col("s").getField(PAIR_KEY))).alias("pair"),
        F.col("s").getField(TERMS_KEY).alias("terms"),
        _date_of(F.col("s").getField(START_KEY)).alias("start_date"),
        end_parts.isNotNull().alias("has_end"),
        _date_of(end_parts).alias("end_date"),
        F.col("s").getField(PAGES_KEY).alias("pages"),
    )
    reason = (
        F.when(~F.col("parses"), "unparsable")
        .when(~F.coalesce(F.col("pair").rlike("^[A-Z]{6}$"), F.lit(False)), "no_pair")
        .when(F.coalesce(F.size("terms"), F.lit(0)) < 1, "no_terms")
        .when(F.col("start_date").isNull() | (F.col("has_end") & F.col("end_date").isNull()), "bad_date")
        .when(F.col("end_date") < F.col("start_date"), "end_before_start")
        .when(F.coalesce(F.col("pages"), F.lit(0)) < 1, "no_pages")
    )
    return typed.select(
        "spec_id", "file_name", "pair", "terms", "start_date", "end_date",
        F.col("pages").cast("int").alias("pages"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def valid_specs(specs: DataFrame) -> DataFrame:
    return specs.where("valid")


def _end_or(as_of) -> Column:
    return F.coalesce(F.col("end_date"), F.lit(as_of).cast("date"))


def _days(first: Column, last: Column) -> Column:
    """Dates ``first..last`` inclusive; empty when last < first."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def job_days(specs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days ``[start, end)`` of each valid spec; a null end means ``as_of``."""
    last = F.date_sub(_end_or(as_of), 1)
    return valid_specs(specs).select(
        "spec_id", "pair", F.explode(_days(F.col("start_date"), last)).alias("day")
    )


def pair_days(specs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each (pair, day) covered by some valid spec, once."""
    return job_days(specs, as_of).select("pair", "day").distinct()


def query_dates(specs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per spec and term, the query's dates ``start..end_q`` with end_q = end - 1 day.

    ``length`` is ``end_q - start`` in days (a one-day query has length 0) and
    ``label`` reads ``Query: <term> Date Range: <start> - <end_q>``.
    """
    end_q = F.date_sub(_end_or(as_of), 1)
    q = valid_specs(specs).select(
        "spec_id", "start_date", end_q.alias("end_q"),
        F.posexplode("terms").alias("term_idx", "query"),
    )
    return q.select(
        "spec_id",
        F.col("term_idx").cast("int").alias("term_idx"),
        "query",
        F.explode(_days(F.col("start_date"), F.col("end_q"))).alias("query_date"),
        F.datediff("end_q", "start_date").cast("int").alias("length"),
        F.concat(
            F.lit("Query: "), F.col("query"), F.lit(" Date Range: "),
            F.col("start_date").cast("string"), F.lit(" - "), F.col("end_q").cast("string"),
        ).alias("label"),
    )


def search_plan(specs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-day queries: each valid spec's days crossed with its terms (as written)."""
    last = F.date_sub(_end_or(as_of), 1)
    v = valid_specs(specs).select(
        "spec_id", "pair", "pages",
        F.explode(_days(F.col("start_date"), last)).alias("search_date"),
        "terms",
    )
    return v.select(
        "spec_id", "pair", "search_date",
        F.posexplode("terms").alias("term_idx", "query"),
        "pages",
    ).select(
        "spec_id", "pair", "search_date",
        F.col("term_idx").cast("int").alias("term_idx"), "query", "pages",
    )


def search_url(query: Column, day: Column, page: Column, base: str = SEARCH_BASE,
               encoding: str = "form") -> Column:
    """News-search URL for one term, day and result page.

    ``encoding='form'`` percent-encodes the term as a form value;
    ``encoding='spaces'`` only turns spaces into '+'.
    """
    q = form_encode(query) if encoding == "form" else F.replace(query, F.lit(" "), F.lit("+"))
    d = F.date_format(day, "MM/dd/yyyy")
    return F.concat(
        F.lit(base + "?q="), q,
        F.lit("&tbs=cdr:1,cd_min:"), d, F.lit(",cd_max:"), d,
        F.lit("&tbm=nws&start="), ((page - 1) * RESULTS_PER_PAGE).cast("string"),
    )


def search_requests(specs: DataFrame, as_of=DEFAULT_AS_OF, base: str = SEARCH_BASE,
                    encoding: str = "form") -> DataFrame:
    """One row per one-day query and result page ``1..pages``."""
    plan = search_plan(specs, as_of)
    pages = F.when(F.col("pages") >= 1, F.sequence(F.lit(1), F.col("pages"))).otherwise(
        F.array().cast("array<int>")
    )
    r = plan.select(
        "spec_id", "pair", "term_idx", "query", "search_date",
        F.explode(pages).alias("page"),
    )
    return r.withColumn(
        "search_url", search_url(F.col("query"), F.col("search_date"), F.col("page"), base, encoding)
    )


def number_repeats(requests: DataFrame) -> DataFrame:
    """Adds ``repeat``: 1 for a term's first place in its spec's list, 2 for the next, and so on."""
    same = Window.partitionBy("spec_id", "query", "search_date", "page").orderBy("term_idx")
    return requests.withColumn("repeat", F.row_number().over(same))


def pair_terms(specs: DataFrame) -> DataFrame:
    """Term positions per pair, from the valid spec with the lowest id for that pair."""
    first = (
        valid_specs(specs).groupBy("pair")
        .agg(F.min(F.struct("spec_id", "terms")).alias("s"))
    )
    return first.select(
        "pair", F.posexplode("s.terms").alias("term_idx", "query")
    ).groupBy("pair", "query").agg(F.min("term_idx").cast("int").alias("term_idx"))
