"""Runnable jobs. Each public job takes ``(spark, root)`` where ``root`` is a folder of
raw tables stored as ``{root}/{name}.parquet``, and returns a DataFrame."""
