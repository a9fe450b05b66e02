"""navwright: mutual-fund data engineering on Spark.

The package cleans landed fund, NAV, transaction and market datasets, fills
daily NAV gaps, derives trailing returns, builds and checks a star schema and
answers reports over it. Every step is a lazy DataFrame transformation so that
Catalyst can prune columns, push filters into the Parquet scan and pick join
strategies at run time.

Layout:

- ``functions``: column expressions (text normalising, number and date
  coercion, date keys, rounding).
- ``sources``: readers and writers (Parquet and CSV tables, JSON payloads,
  semicolon feed lines, per-fund outputs, staging and star tables).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaners, keep-first
  dedup, gap fill, as-of pricing, surrogate keys, quality checks, reports).
- ``plans``: runnable jobs taking ``(spark, root)`` where ``root`` is a folder
  holding one Parquet table per landed dataset.
- ``streaming``: Structured Streaming jobs over landed files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
