"""Paged JSON APIs: take numbered pages up to the first empty or missing one.

The total number of pages is unknown in advance. ``fetch_pages`` calls a
caller-supplied fetch function on executors, a wave of page numbers at a time,
and stops after the first wave that holds an empty page. ``take_pages_until_empty``
then cuts any fetched table of pages at the first empty or missing page.
``resume_pages`` keeps what it receives in a table, so that a load which failed
half-way goes on where it stopped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sinks.writers import table_exists

log = logging.getLogger(__name__)

PAGE_SCHEMA = "page bigint, body string"

#: Answers the rows of ``page`` and ``attempt`` (from 1) with ``page`` and ``body``, NULL where a request failed.
Request = Callable[[DataFrame], DataFrame]


class PagesMissing(RuntimeError):
    """Raised when pages keep failing; what was received stays stored."""


def _is_empty_body(body: F.Column) -> F.Column:
    return body.isNull() | (F.regexp_replace(body, r"\s", "") == F.lit("[]"))


def take_pages_until_empty(pages: DataFrame, first_page: int = 1,
                           page_col: str = "page", body_col: str = "body") -> DataFrame:
    """Pages ``first_page, first_page+1, ...`` up to, not including, the first empty or missing page.

    Later pages, even non-empty ones, are discarded. The cut point is one
    scalar aggregate, so the pages themselves never leave the executors.
    """
    p = pages.select(F.col(page_col).alias("page"), F.col(body_col).alias("body"))
    p = p.filter(F.col("page") >= first_page)
    present = p.select("page").distinct()
    # Candidates for the first missing page: the first page and every successor of a present page.
    first = p.sparkSession.range(first_page, first_page + 1).select(F.col("id").alias("page"))
    missing = present.select((F.col("page") + 1).alias("page")).unionByName(first).join(present, "page", "left_anti")
    empty = p.filter(_is_empty_body(F.col("body"))).select("page")
    stop = missing.unionByName(empty).agg(F.min("page")).scalar()
    return p.filter(F.col("page") < stop)


def fetch_pages(spark: SparkSession, fetch: Callable[[int], str | None],
                first_page: int = 1, wave: int = 64) -> DataFrame:
    """Fetch numbered pages with ``fetch(page) -> body`` on executors, wave by wave.

    Each wave fetches ``wave`` consecutive pages in parallel. Fetching stops
    after the first wave containing an empty or missing page; the driver only
    sees one count per wave. Returns the (page, body) rows up to the cut.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages = batch["id"].tolist()
            yield pd.DataFrame({"page": pages, "body": [fetch(int(n)) for n in pages]})

    fetched: DataFrame | None = None
    start = first_page
    while True:
        # Cached so the stop test and the final read share one fetch; a lost
        # executor simply re-fetches its pages.
        part = (spark.range(start, start + wave, numPartitions=min(wave, 64))
                .mapInPandas(run, PAGE_SCHEMA).cache())
        fetched = part if fetched is None else fetched.unionByName(part)
        if part.filter(_is_empty_body(F.col("body"))).limit(1).count() > 0:
            break
        start += wave
    return take_pages_until_empty(fetched, first_page)


def request_with(fetch: Callable[[int], str]) -> Request:
    """Requests by a function that returns a page's body; one that raises has failed."""
    def attempt(page: int) -> str | None:
        try:
            return fetch(page)
        except Exception as error:  # any failure of the caller's function is a failed request
            log.warning("page %d failed: %s", page, error)
            return None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages = batch["page"].tolist()
            yield pd.DataFrame({"page": pages, "body": [attempt(int(n)) for n in pages]})

    return lambda asked: asked.repartition("page").mapInPandas(run, PAGE_SCHEMA)


def resume_pages(spark: SparkSession, request: Request, store: str, first_page: int = 1, wave: int = 64, tries: int = 5) -> DataFrame:
    """Receive every page up to the first empty one into the table at ``store``; return all requests made for it.

    The table has a row for each request: ``page``, ``attempt`` and ``body``,
    NULL if it failed. Only pages without a body are asked for, also by later
    runs, ``wave`` pages at a time and later a quarter of those received, so that
    many pages take few waves. A page that fails ``tries`` times in one run
    ends it with ``PagesMissing``. One run at a time may write to a store.
    """
    start, failures = first_page, 0
    while True:
        pages = spark.range(start, start + wave).select(F.col("id").alias("page"))
        if table_exists(spark, store):
            made = spark.read.parquet(store).filter(F.col("page").between(start, start + wave - 1))
            known = made.groupBy("page").agg(F.count(F.lit(1)).alias("made"), F.count("body").alias("received"))
            pages = pages.join(known, "page", "left")
        else:
            pages = pages.withColumns({"made": F.lit(0), "received": F.lit(0)})
        open_pages = pages.filter(F.coalesce("received", F.lit(0)) == 0)
        if left := open_pages.count():
            if failures == tries:
                raise PagesMissing(f"{left} pages from page {start} on failed {tries} times; run again to go on")
            asked = open_pages.select("page", (F.coalesce("made", F.lit(0)) + 1).cast("int").alias("attempt"))
            # Written at once: an answer that is not stored would have to be asked for again.
            request(asked).select("page", "body").join(F.broadcast(asked), "page").select("page", "attempt", "body") \
                .write.mode("append").parquet(store)
            failures += 1
        elif made.filter(_is_empty_body(F.col("body")) & F.col("body").isNotNull()).isEmpty():
            start, failures = start + wave, 0
            wave = max(wave, (start - first_page) // 4)
        else:
            return spark.read.parquet(store)
