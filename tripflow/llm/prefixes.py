"""Which beginnings conversations share, and how much text sharing them saves.

Every distinct sequence of first turns is a node of a prefix trie. Conversations
are sorted by their turns and cut into shards of bounded size. A shard packs its
part of the trie into a double array: turn ``t`` leads from node ``s`` to slot
``base[s] + t``, which is a child of ``s`` if ``check`` says so there. Walking its
conversations through the arrays gives the figures of its nodes.

Only the nodes above a cut lie in more than one shard. Their figures are sums over
conversations, so those of all shards are merged by node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.operators.relational import sized_broadcast
from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table

#: About how many turns one shard holds.
SHARD_TURNS = 1 << 17
#: Bytes of the hash that stands for a turn in a path.
TURN_BYTES = 16
FREE, ROOT = -1, -2
#: Places tried for the children of one node before they go behind all others.
ATTEMPTS = 64

NODES = ("node binary, shared boolean, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint")
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


# ---------------------------------------------------------------- the double array

class DoubleArray:
    """A trie over sequences of dense turn ids, which all lie in ``turns`` one after the other."""

    def __init__(self, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base, self.check = np.zeros(1024, dtype=np.int64), np.full(1024, FREE, dtype=np.int64)
        self.check[0], self.low = ROOT, 1
        kinds = int(turns.max(initial=0)) + 1
        nodes, rows = np.zeros(len(lengths), dtype=np.int64), np.flatnonzero(lengths > 0)
        depth = 0
        while len(rows):
            edges, edge = np.unique(nodes[rows] * kinds + turns[starts[rows] + depth], return_inverse=True)
            nodes[rows] = self._add(edges // kinds, edges % kinds)[edge]
            depth += 1
            rows = rows[lengths[rows] > depth]

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, dtype=np.int64)])

    def _add(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Give each child of the sorted ``parents`` a slot."""
        heads, first, sizes = np.unique(parents, return_index=True, return_counts=True)
        slots = np.empty(len(parents), dtype=np.int64)
        for i in np.flatnonzero(sizes > 1):
            children = slice(first[i], first[i] + sizes[i])
            slots[children] = self._room(turns[children] - turns[first[i]]) + turns[children] - turns[first[i]]
            self.check[slots[children]] = heads[i]
        alone = first[sizes == 1]
        self._reach(self.low + int((self.check[self.low:] != FREE).sum()) + len(alone) + 1)
        free = self.low + np.flatnonzero(self.check[self.low:] == FREE)
        slots[alone], self.low = free[:len(alone)], int(free[len(alone)])
        self.check[slots[alone]] = parents[alone]
        self.base[heads] = slots[first] - turns[first]
        return slots

    def _room(self, offsets: np.ndarray) -> int:
        """The first slot found from which all ``offsets`` are free."""
        at, width = self.low, max(1, (1 << 16) // len(offsets))
        for _ in range(ATTEMPTS):
            self._reach(at + width + int(offsets[-1]) + 1)
            free = at + np.flatnonzero(self.check[at:at + width] == FREE)
            fits = free[(self.check[free[:, None] + offsets] == FREE).all(axis=1)]
            if len(fits):
                return int(fits[0])
            at += width
        at = len(self.check)
        self._reach(at + int(offsets[-1]) + 1)
        return at

    def walk(self, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The nodes that each sequence passes, from the root on; ``FREE`` where it leaves the trie."""
        places = starts + np.arange(len(starts))
        nodes = np.full(int(lengths.sum()) + len(lengths), FREE, dtype=np.int64)
        nodes[places] = 0
        rows, depth = np.flatnonzero(lengths > 0), 0
        while len(rows):
            here = nodes[places[rows] + depth]
            there = self.base[here] + turns[starts[rows] + depth]
            known = (there >= 0) & (there < len(self.check))
            known[known] = self.check[there[known]] == here[known]
            rows, depth = rows[known], depth + 1
            nodes[places[rows] + depth] = there[known]
            rows = rows[lengths[rows] > depth]
        return nodes


def _dense(keys: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Numbers from 0 for equal turns, in the order of their first depth, so that siblings are close."""
    _, kinds = np.unique(keys, axis=0, return_inverse=True)
    kinds = kinds.reshape(-1)
    order = np.argsort(depth, kind="stable")
    _, first = np.unique(kinds[order], return_index=True)
    dense = np.empty(len(first), dtype=np.int64)
    dense[np.argsort(first)] = np.arange(len(first))
    return dense[kinds]


def _shared_turns(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other)) // TURN_BYTES
    differ = (np.frombuffer(one, np.uint8, length * TURN_BYTES) != np.frombuffer(other, np.uint8, length * TURN_BYTES))
    return int(np.argmax(differ)) // TURN_BYTES if differ.any() else length


def _shard_nodes(paths: pa.Table, edge: pa.Table) -> pa.Table:
    """The nodes of one shard. ``edge`` holds the last path before it, null for the first shard."""
    paths = paths.sort_by("path").combine_chunks()
    texts = paths["path"].to_pylist()
    before = edge["before"][0].as_py() if len(edge) else None
    lengths = np.array([len(text) // TURN_BYTES for text in texts], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    turn_row = np.repeat(np.arange(len(texts)), lengths)
    turns = _dense(np.frombuffer(b"".join(texts), dtype=np.uint64).reshape(-1, 2), np.arange(len(turn_row)) - starts[turn_row])
    trie = DoubleArray(turns, starts, lengths)
    slots, first, node = np.unique(trie.walk(turns, starts, lengths), return_index=True, return_inverse=True)

    row = np.repeat(np.arange(len(texts)), lengths + 1)
    begin = starts + np.arange(len(texts))
    depth = np.arange(len(row)) - begin[row]
    # How many turns each path has in common with the one before it, and whether it goes on from that one's end.
    seen = np.ones(len(row), dtype=bool)
    seen[first] = False
    common = np.bincount(row, seen, len(texts)).astype(np.int64) - 1
    common[0] = _shared_turns(before, texts[0]) if before is not None else 0
    extends = common == np.concatenate([[len(before) // TURN_BYTES if before is not None else -1], lengths[:-1]])

    # Text below a node: of all conversations, less that of each different turn once.
    size = np.concatenate([[0], np.cumsum(paths["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False))]).astype(np.int64)
    end = size[(starts + lengths)[row]]
    copies = paths["n"].to_numpy()[row]
    saved = copies * (end - size[starts[row] + np.maximum(depth, 1) - 1])
    fresh = end - size[starts[row] + np.minimum(np.maximum(depth, common[row] + 1) - 1, lengths[row])]

    def total(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(slots), dtype=np.int64)
        np.add.at(out, node, values)
        return out

    members = np.full(len(slots), np.iinfo(np.int64).max)
    np.minimum.at(members, node, paths["conv_id"].to_numpy()[row])
    shared = np.zeros(len(slots), dtype=bool)
    shared[node[row == len(texts) - 1]] = True
    if before is not None:
        shared[node[(row == 0) & (depth <= common[0])]] = True

    names: list[bytes] = [b""] * len(slots)
    new = np.zeros(len(row), dtype=bool)
    new[first] = True
    for r in np.unique(row[first]):
        text, place = texts[r], begin[r] + int(np.argmax(new[begin[r]:begin[r] + lengths[r] + 1]))
        known = (place - begin[r]) * TURN_BYTES
        digest = hashlib.sha256(text[:known])
        names[node[place]] = digest.digest()
        for place in range(place + 1, begin[r] + lengths[r] + 1):
            digest.update(text[known:known + TURN_BYTES])
            known += TURN_BYTES
            names[node[place]] = digest.digest()

    level = depth[first]
    parent = node[np.maximum(first - 1, 0)]
    upper = (level > 0) & shared[parent]
    return pa.table({
        "node": pa.array(names, pa.binary()), "shared": shared,
        "parent": pa.array([names[p] if u else None for p, u in zip(parent, upper)], pa.binary()),
        "conv_id": members, "depth": level,
        "parent_conv_id": pa.array(members[parent], mask=(level == 0) | upper),
        "n_convs": total(copies), "n_children": total((common[row] <= depth) & (depth < lengths[row])),
        "n_leaves": total(~(extends[row] & (common[row] >= depth))), "saved_tokens": total(saved - fresh)})


# ---------------------------------------------------------------- conversations

def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (role, text), by ``turn``, null first, ties by role and text; null texts are empty.

    Rows without a ``conv_id`` belong to no conversation. Repeated rows are repeated turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the ``node`` at which it ends, the ``path`` to there and the ``sizes`` of its texts.

    A path has a hash for each turn; a node's name is the hash of its path.
    """
    def name(turn: Column) -> Column:
        whole = F.concat(F.octet_length(turn.role).cast("string"), F.lit(":"), turn.role, turn.text)
        return F.substring(F.sha2(whole, 256), 1, 2 * TURN_BYTES)

    path = F.unhex(F.array_join(F.transform("turns", name), ""))
    return conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda t: F.length(t.text)).alias("sizes")).select(
        "conv_id", F.unhex(F.sha2("path", 256)).alias("node"), "path", "sizes")


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """Every node of the trie over ``paths``, as ``conversation_paths`` gives them.

    ``node``, its smallest member ``conv_id``, ``depth`` (the root has 0), the
    ``conv_id`` of its parent, its members, children, and the childless nodes in
    its subtree, which it belongs to. ``saved_tokens`` is the text, in code
    points, that its subtree would hold again if nothing were shared. Without
    conversations there is no node.
    """
    spark = paths.sparkSession
    different = materialize(paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.max("sizes").alias("sizes")),
                            work_dir(spark, "different_paths"))
    turns = different.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = materialize(different.repartitionByRange(turns // SHARD_TURNS + 1, "path").withColumn("shard", F.spark_partition_id()),
                         work_dir(spark, "path_shards"))
    edges = shards.groupBy("shard").agg(F.max("path").alias("last")).select(
        "shard", F.lag("last").over(Window.orderBy("shard")).alias("before"))
    nodes = materialize(shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_shard_nodes, NODES), work_dir(spark, "shard_nodes"))

    upper = nodes.filter("shared").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in FIGURES])
    every = nodes.filter("not shared").drop("shared").unionByName(upper)
    parents = sized_broadcast(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper_conv_id")))
    below = every.filter("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("upper_conv_id"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", *FIGURES]
    return every.filter("parent is null").select(*columns).unionByName(below.select(*columns))


# ---------------------------------------------------------------- who ends where

def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node as one text."""
    for batch in batches:
        if batch.num_rows:
            ids, runs = batch.column("conv_id").to_pylist(), pc.run_end_encode(batch.column("node"))
            ends = runs.run_ends.to_pylist()
            begins = [0, *ends[:-1]]
            yield pa.RecordBatch.from_arrays([runs.values, pa.array([ids[b] for b in begins], pa.int64()),
                                              pa.array([",".join(map(str, ids[b:e])) for b, e in zip(begins, ends)], pa.string())],
                                             ["node", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its ids, which come in order; only the state of one hash is kept."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done: dict[bytes, str] = {}
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    done[node] = digest.hexdigest()
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    if node is not None:
        yield _digests({node: digest.hexdigest()})


def _digests(found: dict[bytes, str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.string())], ["node", "ends_sha256"])


def ends_digests(paths: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 over the comma-joined ids, ascending, of the conversations that end there.

    The ids of one node are sorted and joined in many tasks; the last one only hashes their texts in order.
    """
    ends = paths.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    listed = ends.mapInArrow(_listed, "node binary, first bigint, ids string")
    return listed.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed, "node binary, ends_sha256 string")


def prefix_digests(conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of ``conversations`` (``conv_id``, ``turns``), each with a digest of those that end there."""
    paths = materialize(conversation_paths(conversations), work_dir(conversations.sparkSession, "conversation_paths"))
    return prefix_nodes(paths).join(ends_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", *FIGURES, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of the conversations table."""
    return prefix_digests(ordered_turns(load_table(spark, root, "conversations")))
