"""tidemill: retail and operations analytics as composable Spark DataFrame jobs.

Modules:
  sources    declared table schemas, readers (Parquet, JDBC, workbooks, stored pages) and sinks
  functions  Column -> Column helpers (labels, dates, rounding, text cleaning)
  operators  DataFrame -> DataFrame building blocks (FIFO matching, price statistics,
             snapshot upserts, heavy hitters)
  plans      end-to-end jobs: pricing, baskets, ledger, reports, sun times, places
  streaming  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
