"""tripflow: taxi-trip ingestion, warehouse modelling, quality checks, analytics,
event-time streaming and embedding retrieval, written as Spark DataFrame jobs.

Layout:
  sources/    readers for Parquet, CSV, JSON, paged JSON, topics and monthly files
  sinks/      writers: replace, append, partitioned, insert-only and upsert merges
  functions/  Column helpers (hashes, casts, code maps, time arithmetic)
  operators/  relational building blocks (dedup, lookups, top-k) and data checks
  plans/      DataFrame-to-DataFrame models (staging, fact, marts, reports, retrieval)
  streaming/  message codecs, windowed aggregations and keyed streaming sinks
  jobs/       runnable jobs over a folder of tables: each takes (spark, root)
"""

__version__ = "0.1.0"
