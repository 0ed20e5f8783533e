"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import work_dir
from tripflow.sinks.writers import materialize


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or not larger) neighbours to the least node around it."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))
    tied = both.join(least, F.col("a") == F.col("node"))
    kept = tied.filter(F.col("b") > F.col("a")) if larger else tied
    out = kept.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.union(least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return out.filter(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node in ``links`` but the least ones.

    ``links`` has bigint columns ``a`` and ``b``. Large and small stars take
    turns until nothing changes, in about as many rounds as the logarithm of
    the longest chain; each round is written to the shared work folder.
    """
    spark, before = links.sparkSession, None
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    while True:
        links = materialize(_stars(_stars(links, larger=True), larger=False), work_dir(spark, "components"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
