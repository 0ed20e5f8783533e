"""Removing passages that already occur in an earlier document.

Each window of 50 words holds an anchor: the 10-word phrase with the least hash
in it. A passage can recur only if its anchors do, so phrases found in two or
more documents are confirmed first. Documents are then dealt over shards; each
shard compiles the confirmed phrases of its documents into an Aho-Corasick
automaton and streams the documents through it, which locates every occurrence.
The windows around the occurrences are compared over all documents, and words
of windows that a smaller ``doc_id`` has as well are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import texts, texts_beside, texts_with
from tripflow.llm.filters import bitmap, contains
from tripflow.llm.words import anchors, find_words, inside_texts, row_of, text_bytes, window_hashes, word_hashes
from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table

WINDOW_WORDS = 50
PHRASE_WORDS = 10
# An automaton takes about 100 bytes a letter; a shard's phrases have fewer letters than its texts.
SHARD_WORDS = 250_000


def _phrases(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows that lie in one text."""
    starts = inside_texts(bounds, window)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.int64)
    grams = window_hashes(hashes, PHRASE_WORDS)
    at = np.unique(anchors(grams, window - PHRASE_WORDS + 1)[starts])
    return at, grams[at].view(np.int64)


def _digests(window: int):
    """Each text's number of words and anchors."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sizes, found = [], [], []
            for _, hashes, bounds in word_hashes(batch.column("text")):
                at, phrases = _phrases(hashes, bounds, window)
                counts.append(np.diff(bounds))
                sizes.append(np.diff(np.searchsorted(at, bounds)))
                found.append(phrases)
            none = [np.zeros(0, dtype=np.int64)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.concatenate(counts or none)),
                pa.ListArray.from_arrays(np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int32),
                                         np.concatenate(found or none))],
                ["doc_id", "n_words", "phrases"])

    return digest


def _phrase_texts(documents: DataFrame, confirmed: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``phrase`` and its words between spaces, for each anchor that may be confirmed."""
    wanted = bitmap(confirmed, "phrase")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            owners, hashes_found, spelled = [], [], []
            data, limits = text_bytes(batch.column("text"))
            for first, hashes, bounds in word_hashes(batch.column("text")):
                at, phrases = _phrases(hashes, bounds, window)
                near = contains(wanted.value, phrases)
                at, phrases = at[near], phrases[near]
                last = first + len(bounds) - 1
                starts, ends, _ = find_words(data[limits[first]:limits[last]], limits[first:last + 1] - limits[first])
                part = data[limits[first]:limits[last]]
                spelled += [b" " + b" ".join(part[a:b].tobytes().split()) + b" "
                            for a, b in zip(starts[at], ends[at + PHRASE_WORDS - 1])]
                owners.append(ids[first + np.searchsorted(bounds, at, side="right") - 1])
                hashes_found.append(phrases)
            none = [np.zeros(0, dtype=np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(owners or none)), pa.array(np.concatenate(hashes_found or none)),
                 pa.array(spelled, pa.binary())], ["doc_id", "phrase", "words"])

    return documents.mapInArrow(spell, "doc_id bigint, phrase bigint, words binary")


def _locate(window: int):
    """Streams a shard's texts through the automaton of its phrases; gives the windows around the hits."""

    def locate(documents: pa.Table, phrases: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(documents) and len(phrases):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for words in phrases["words"].to_pylist():
                automaton.add_word(words.decode("latin-1"))  # one letter a byte
            automaton.make_automaton()
            ids = documents["doc_id"].to_numpy()
            data, limits = text_bytes(documents["text"])
            for first, hashes, bounds in word_hashes(documents["text"].combine_chunks()):
                windows = window_hashes(hashes, window).view(np.int64)
                for row in range(len(bounds) - 1):
                    start, end = int(bounds[row]), int(bounds[row + 1])
                    if end - start < window:
                        continue
                    a, b = limits[first + row], limits[first + row + 1]
                    line = b" " + b" ".join(data[a:b].tobytes().split()) + b" "
                    hits = np.fromiter((end for end, _ in automaton.iter(line.decode("latin-1"))), dtype=np.int64)
                    gaps = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
                    phrase = np.searchsorted(gaps, hits) - PHRASE_WORDS
                    change = np.zeros(end - start + 1, dtype=np.int64)
                    np.add.at(change, np.maximum(phrase - (window - PHRASE_WORDS), 0), 1)
                    np.add.at(change, phrase + 1, -1)
                    near = np.flatnonzero(np.cumsum(change)[:end - start - window + 1])
                    out[0].append(windows[start + near])
                    out[1].append(np.full(len(near), ids[first + row]))
                    out[2].append(near)
        return pa.table([pa.array(np.concatenate(x or [np.zeros(0, dtype=np.int64)])) for x in out],
                        ["window", "doc_id", "start"])

    return locate


def _without(window: int):
    """The texts without the words that their covered windows hold."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            starts, limits = batch.column("starts").flatten().to_numpy(), batch.column("starts").offsets.to_numpy()
            limits = limits - limits[0]
            data, bounds = text_bytes(batch.column("text"))
            for row in range(batch.num_rows):
                words = data[bounds[row]:bounds[row + 1]].tobytes().split()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                at = starts[limits[row]:limits[row + 1]]
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                stay = np.cumsum(change)[:-1] == 0
                total.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stay)]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return cut


def repeated_windows(documents: DataFrame, digests: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and ``start`` (word) of each window that also starts in a document with a smaller id."""
    spark = documents.sparkSession
    anchored = digests.select("doc_id", "n_words", F.explode("phrases").alias("phrase"))
    confirmed = materialize(anchored.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                            .filter("low < high").select("phrase"), work_dir(spark, "phrases"))
    spelled = materialize(_phrase_texts(documents, confirmed, window).join(confirmed, "phrase", "left_semi"),
                          work_dir(spark, "phrase_texts"))
    holders = spelled.select("doc_id").distinct()
    words = digests.join(holders, "doc_id", "left_semi").agg(F.sum("n_words")).first()[0] or 0
    shards = max(1, math.ceil(words / SHARD_WORDS))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    held = spelled.select(shard, "words").distinct().groupBy("shard")
    dealt = texts_with(documents, holders).select("doc_id", "text", shard).groupBy("shard")
    windows = materialize(dealt.cogroup(held).applyInArrow(_locate(window), "window bigint, doc_id bigint, start bigint"),
                          work_dir(spark, "windows"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    return windows.join(first, "window").filter(F.col("doc_id") > F.col("low")).select("doc_id", "start")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What is left of each document without passages that occur in earlier ones.

    A word goes if a run of ``window`` words that covers it also starts in a
    document with a smaller ``doc_id``; runs are judged on the input. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the kept words joined
    by single spaces. It is empty for null texts and texts without words; texts shorter than the window lose nothing. Rows that share an id
    must have the same text. Other columns are ignored.
    """
    spark, documents = documents.sparkSession, texts(documents)
    digests = materialize(documents.mapInArrow(
        _digests(window), "doc_id bigint, n_words bigint, phrases array<bigint>"),
        work_dir(spark, "text_digests"))
    covered = materialize(repeated_windows(documents, digests, window).distinct().groupBy("doc_id").agg(
        F.collect_list("start").alias("starts")), work_dir(spark, "covered"))
    return texts_beside(documents, covered, "starts").mapInArrow(
        _without(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Counts and digests of all documents without the 50-word passages that earlier documents have."""
    rest = remove_repeated_passages(load_table(spark, root, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
