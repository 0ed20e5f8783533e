"""Finding benchmark passages in documents, also where some words were replaced.

A spaced seed is a hash over a few of eight consecutive words; a replaced word
at a position that the mask ignores does not change it. The masks are chosen so
that aligned words of which at most a fifth differ agree in at least one seed.
Seeds of the documents are joined with those of the benchmark, and the words
around each hit are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import texts
from tripflow.llm.filters import bitmap, contains
from tripflow.llm.words import mix, row_of, word_hashes
from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table

SPAN = 8
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 3, 5, 6, 7), (1, 2, 3, 6, 7))
OVERLAP = 13  # words; a shorter passage must overlap as a whole
AGREEMENT = 80  # per cent of the overlap's words
_AROUND = OVERLAP - SPAN

_SEEDS = "seed bigint, doc_id bigint, at bigint, length bigint, words array<bigint>"


def _seeds(wanted=None):
    """Every seed of the texts, or those in the bitmap ``wanted``, with the words around it."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, hashes, bounds in word_hashes(batch.column("text"), lower=True):
                rows = row_of(bounds)
                starts = np.flatnonzero(np.arange(len(rows)) + SPAN <= bounds[1:][rows])
                last = len(hashes) - SPAN + 1
                for number, mask in enumerate(MASKS):
                    if not len(starts):
                        continue
                    total = np.full(last, number, dtype=np.uint64)
                    for place in mask:
                        total += hashes[place:place + last] * factors[place]
                    seed = mix(total).view(np.int64)
                    at = starts if wanted is None else starts[contains(wanted.value, seed[starts])]
                    around = at[:, None] + np.arange(-_AROUND, SPAN + _AROUND)
                    begin, end = bounds[rows[at]], bounds[rows[at] + 1]
                    inside = (around >= begin[:, None]) & (around < end[:, None])
                    words = np.where(inside, hashes[np.clip(around, 0, len(hashes) - 1)], np.uint64(0)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(seed[at]), pa.array(ids[first + rows[at]]), pa.array(at - begin), pa.array(end - begin),
                        pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * words.shape[1],
                                                 pa.array(words.ravel(), mask=~inside.ravel()))],
                        ["seed", "doc_id", "at", "length", "words"])

    return seeds


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark text: ``doc_id``, ``item_id``, ``first_word`` and ``agreeing``.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared with A-Z as
    a-z. A document holds an item if 13 consecutive words of the item (all, if
    it has fewer) stand in it with at most a fifth of them replaced.
    ``first_word`` is where the first such place begins, ``agreeing`` the most
    words that agree in one. Items and documents of fewer than eight words, and
    null texts, match nothing: so few words recur by chance. Documents without
    benchmark text give no row.
    """
    spark = documents.sparkSession
    items = texts(benchmark.withColumn("doc_id", F.col("item_id"))).mapInArrow(_seeds(), _SEEDS)
    items = materialize(items.select("seed", F.col("doc_id").alias("item_id"), "length",
                                     F.col("words").alias("item_words")).distinct(), work_dir(spark, "benchmark_seeds"))
    hits = texts(documents).mapInArrow(_seeds(bitmap(items, "seed")), _SEEDS).drop("length").join(items, "seed")

    width = F.least(F.lit(OVERLAP), F.col("length")).cast("int")
    same = F.zip_with("words", "item_words", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    places = F.sequence(F.lit(1), F.lit(SPAN + 2 * _AROUND + 1) - width)
    agreeing = F.array_max(F.transform(places, lambda p: F.aggregate(
        F.slice("same", p, width), F.lit(0), lambda total, x: total + x)))
    return hits.withColumn("same", same).withColumn("agreeing", agreeing).filter(
        F.col("agreeing") * 100 >= width * AGREEMENT).groupBy("doc_id", "item_id").agg(
        F.min("at").alias("first_word"), F.max("agreeing").alias("agreeing"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds text of the benchmark table, with the items it holds."""
    return benchmark_overlaps(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
