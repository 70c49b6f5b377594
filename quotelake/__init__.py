"""quotelake: market-news and FX-tick datasets built as Spark DataFrame jobs.

The package turns job specs (currency pair, search terms, date range, result
pages) into search plans, pulls article links out of stored result pages,
extracts article records from stored article fetches, slices quote ticks by
UTC day, and keeps both datasets in a date-partitioned lake that can be
listed, read back and rebuilt.

Layout:

* ``functions`` - column expressions (HTML, URLs, dates, CSV text, literals).
* ``sources``   - table readers, the object-store dump, and sinks.
* ``operators`` - DataFrame-in, DataFrame-out operators.
* ``plans``     - end-to-end batch jobs (backfills, imports, merges).
* ``streaming`` - incremental ingest with Structured Streaming.
* ``queries``   - ready-made reports taking ``(spark, base_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "queries"]
