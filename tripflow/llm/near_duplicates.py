"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

A document's minima under many hash functions make band keys; documents that
share a band are candidates. Only the low bits of the minima are kept, packed,
and the agreement of two packed signatures, corrected for chance, estimates
the similarity of a candidate pair. Pairs that may reach the threshold are
then confirmed on the sets themselves.

Members of a band are compared inside one task, in blocks of bounded size, and
no task hands on pairs: a first pass over a few bands links each document with
its most similar partner only, which joins most of a group of copies. A second
pass over all bands takes the candidates that still lie in two components,
compares their full sets where they meet, and hands on the links that join two
components. So the rows handed on grow with a group's members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import texts, whole_groups
from tripflow.llm.components import components
from tripflow.llm.filters import bitmap, contains
from tripflow.llm.words import mix, whole_hash, window_hashes, word_hashes
from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
BANDS, BAND_ROWS = 32, 4  # a pair at 0.8 shares no band once in 20 million times
HASHES = 384  # the first of them make the bands, all of them the estimate
BITS = 4  # kept of each minimum
# Estimates that miss a similarity of 0.8 by more than this are over four standard deviations off.
MARGIN = 0.09
FIRST_BANDS = 8  # looked at in the first pass
# Members of a band that one block holds, and shingles of their sets.
BLOCK_ROWS, BLOCK_SHINGLES = 4096, 1 << 20
GROUP_ROWS = 1024

_RANDOM = np.random.default_rng(20_240_229)
_FLIPS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]
_FACTORS = (_RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1))[:, None]
_NIBBLES = np.uint64(0x1111111111111111)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, hashed and sorted; a short text is one shingle."""
    for _, hashes, bounds in word_hashes(column, lower=True):
        grams = window_hashes(hashes, words)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= words:
                yield np.unique(grams[start:end - words + 1])
            else:
                yield whole_hash(hashes[start:end]) if end > start else hashes[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 1024):
        hashed = (values[at:at + 1024] ^ _FLIPS) * _FACTORS
        hashed ^= hashed >> np.uint32(15)  # else the minima of several functions tend to fall together
        hashed *= np.uint32(0x85EBCA6B)
        np.minimum(out, hashed.min(axis=1), out=out)
    return out


def _sketch(words: int):
    band = np.arange(BANDS, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                low = minima(shingles)
                sizes.append(len(shingles))
                keys.append(np.array([shingles.sum(), mix(shingles ^ np.uint64(words)).sum()], dtype=np.uint64).tobytes())
                packed = low[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
                bands.append(mix(mix(packed[:, 0] << np.uint64(32) | packed[:, 1]) + band
                                 ^ (packed[:, 2] << np.uint64(32) | packed[:, 3])).view(np.int64))
                bits = (low & np.uint32((1 << BITS) - 1)).astype(np.uint8)
                signatures.append((bits[::2] << BITS | bits[1::2]).tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, BANDS * len(sizes) + 1, BANDS, dtype=np.int32),
                                         np.concatenate(bands) if bands else np.zeros(0, np.int64)),
                pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_key", "bands", "signature"])

    return sketch


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures: agreeing minima beyond those that agree by chance."""
    differ = a ^ b
    differ = (differ | differ >> np.uint64(1) | differ >> np.uint64(2) | differ >> np.uint64(3)) & _NIBBLES
    agree = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / HASHES
    return (agree - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def _candidates(table: pa.Table, similarity_pct: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows in one bucket and two components that may be similar enough, with their estimates.

    They come by distance between the rows, so no row is the later one of two pairs at once.
    """
    group, label, size = (table[c].to_numpy() for c in ("bucket", "label", "n_shingles"))
    packed = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint64).reshape(len(group), -1)
    rows, gap = np.arange(len(group)), 0
    while len(rows):
        gap += 1
        rows = rows[rows + gap < len(group)]
        rows = rows[group[rows] == group[rows + gap]]
        later = rows + gap
        near = (label[rows] != label[later]) & (
            np.minimum(size[rows], size[later]) * 100 >= similarity_pct * np.maximum(size[rows], size[later]))
        x, y = rows[near], later[near]
        score = similarity(packed[x], packed[y])
        likely = score >= similarity_pct / 100 - MARGIN
        yield x[likely], y[likely], score[likely]


def _best_partner(similarity_pct: int):
    """Links each row to the most similar row before it in its bucket."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", GROUP_ROWS):
            ids = table["doc_id"].to_numpy()
            best, partner = np.full(len(ids), -1.0), np.zeros(len(ids), dtype=np.int64)
            for x, y, score in _candidates(table, similarity_pct):
                better = score > best[y]
                best[y[better]], partner[y[better]] = score[better], ids[x[better]]
            found = best >= 0
            yield pa.RecordBatch.from_arrays([pa.array(partner[found]), pa.array(ids[found])], ["a", "b"])

    return link


def _undecided(similarity_pct: int):
    """The rows that may be similar enough to a row of another component in their bucket."""

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", GROUP_ROWS):
            found = np.zeros(len(table), dtype=bool)
            for x, y, _ in _candidates(table, similarity_pct):
                found[x] = found[y] = True
            yield from table.select(["bucket", "doc_id", "label"]).filter(pa.array(found)).to_batches()

    return undecided


def joining_links(ids: np.ndarray, label: np.ndarray, sets: pa.ListArray, similarity_pct: int) -> list[tuple[int, int]]:
    """Links between rows whose sets are similar enough, as many as it takes to join their components."""
    _, label, members = np.unique(label, return_inverse=True, return_counts=True)
    order = np.argsort(members[label], kind="stable")  # so that rows of the largest component meet only the others
    ids, label, sets = ids[order], label[order], sets.take(pa.array(order))
    size = sets.value_lengths().to_numpy()
    start = np.cumsum(size) - size
    shingles, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    mark, links = np.zeros(len(shingles), dtype=np.uint8), []
    for row in range(len(ids) - 1):
        rest = slice(row + 1, None)
        if (label[rest] == label[row]).all():
            continue
        own = codes[start[row]:start[row] + size[row]]
        mark[own] = 1
        common = np.add.reduceat(mark[codes[start[row + 1]:]], start[rest] - start[row + 1], dtype=np.int64)
        mark[own] = 0
        for other in row + 1 + np.flatnonzero(common * 100 >= similarity_pct * (size[row] + size[rest] - common)):
            if label[other] != label[row]:
                links.append((int(ids[row]), int(ids[other])))
                label[label == label[row]] = label[other]
    return links


def _joined(similarity_pct: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", GROUP_ROWS):
            group, ids, label = (table[c].to_numpy() for c in ("bucket", "doc_id", "label"))
            sets = table["shingles"].combine_chunks()
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            links = [link for start, end in zip(cuts[:-1], cuts[1:]) for link in
                     joining_links(ids[start:end], label[start:end], sets.slice(start, end - start), similarity_pct)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return join


def _sets_of(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents whose ids are in ``wanted``, and of few others."""
    ids = bitmap(wanted, "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(contains(ids.value, batch.column("doc_id").to_numpy())))
            found = list(shingle_sets(batch.column("text"), words))
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values)], ["doc_id", "shingles"])

    return documents.mapInArrow(sets, "doc_id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(first, "a").join(second, "b").filter(
        common * 100 >= union * similarity_pct).select("a", "b").distinct()


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Who shares a band with others; large buckets are dealt over pairs of blocks.

    Of the bands that hold the same documents only the first counts; ``place`` is its number.
    """
    banded = representatives.select("doc_id", "n_shingles", F.posexplode("bands").alias("place", "band"))
    shared = banded.groupBy("band").agg(
        F.min("place").alias("place"), F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"),
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bit_xor(F.xxhash64("doc_id")).alias("who"),
        F.sum(F.xxhash64("doc_id", F.lit(1)).cast("decimal(38,0)")).alias("sum")).filter("low < high")
    shared = shared.groupBy("members", "shingles", "low", "high", "who", "sum").agg(
        F.min(F.struct("place", "band")).alias("first"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return banded.select("doc_id", "band").join(shared.select("first.*", blocks.alias("blocks")), "band").withColumn(
        "own", own).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).filter(
        "blocks = 1 or own <> other").select(
        "doc_id", "place", F.when(F.col("blocks") == 1, F.col("band")).otherwise(
            F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"))


def _dealt(members: DataFrame) -> DataFrame:
    return members.repartition("bucket").sortWithinPartitions("bucket", "doc_id")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, similarity_pct: int = SIMILARITY) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked when their sets of ``words``-word shingles (A-Z as
    a-z) have at least ``similarity_pct`` per cent in common. Returns one row
    per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id``, the
    smallest id reachable over links, and ``kept``, true for that document
    itself. A text of fewer words is one shingle; null texts and texts without
    words have none and are linked with nothing. Rows that share an id count
    as one document. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = texts(documents)
    sketches = materialize(documents.mapInArrow(
        _sketch(words), "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, signature binary"),
        work_dir(spark, "sketches"))
    equal = materialize(sketches.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("first")), work_dir(spark, "equal_sets"))
    heads = equal.select(F.col("first").alias("doc_id"), F.col("set_key").alias("key"))
    representatives = materialize(sketches.join(heads, "doc_id").filter(F.col("set_key") == F.col("key")).select(
        "doc_id", "n_shingles", "bands", "signature"), work_dir(spark, "representatives"))
    buckets = materialize(_bucket_members(representatives), work_dir(spark, "buckets"))
    sets = materialize(_sets_of(documents, buckets.select("doc_id"), words), work_dir(spark, "shingle_sets"))
    signatures = representatives.select("doc_id", "n_shingles", "signature")

    members = buckets.join(signatures, "doc_id").select("*", F.col("doc_id").alias("label"))
    pairs = _dealt(members.filter(F.col("place") < FIRST_BANDS)).mapInArrow(
        _best_partner(similarity_pct), "a bigint, b bigint").distinct()
    links = materialize(_confirmed(pairs, sets, similarity_pct), work_dir(spark, "links"))
    labels = components(links)

    members = members.drop("label").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("component", "doc_id"))
    mixed = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    undecided = materialize(_dealt(members.join(mixed.select("bucket"), "bucket").select(
        "bucket", "doc_id", "label", "n_shingles", "signature")).mapInArrow(
        _undecided(similarity_pct), "bucket bigint, doc_id bigint, label bigint"), work_dir(spark, "undecided"))
    joined = materialize(_dealt(undecided.join(sets, "doc_id").select("bucket", "doc_id", "label", "shingles")).mapInArrow(
        _joined(similarity_pct), "a bigint, b bigint"), work_dir(spark, "joining_links"))
    if not joined.isEmpty():
        labels = components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(joined))

    placed = sketches.select("doc_id", "n_shingles", "set_key").join(
        equal.drop("n_shingles"), "set_key", "left").withColumn(
        "node", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")))
    placed = placed.join(labels, "node", "left")
    component = F.coalesce("component", "node")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         (F.col("doc_id") == component).alias("kept"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles."""
    return near_duplicates(load_table(spark, root, "documents"), words=4)
