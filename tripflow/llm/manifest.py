"""A Merkle manifest of a dataset: one hash over all rows, and a proof for each row.

Rows are leaves. Each language has a tree, and the roots of these trees are the
leaves of one more. A level of a tree hashes every two neighbours into one node;
a last node without a neighbour is hashed alone. Whoever holds the root can check
a single row against it by its proof, without the other rows.

The binary digits of a leaf's rank say where it stands in each level. They are
grouped away one after the other, which nests nodes in their parents, for blocks
of ``2 ** LEVELS`` leaves at a time; the blocks' roots are the leaves of the next,
far smaller round. One nested row a block then yields the proofs of all its leaves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.operators.relational import sized_broadcast
from tripflow.session import work_dir
from tripflow.sinks.writers import materialize

#: The columns that a leaf covers, in this order.
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Tree levels that are nested in one row.
LEVELS = 8


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of all values, each preceded by its length in bytes; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Nodes with their ``rank`` in their tree, from 0, and the tree's ``width``.

    Rows are dealt by range and counted per range, so a tree may fill many tasks.
    """
    laid = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("place", F.monotonically_increasing_id()), work_dir(nodes.sparkSession, "leaves_in_order"))
    laid = laid.withColumn("range", F.shiftright("place", 33))
    counts = laid.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    return laid.join(sized_broadcast(starts), ["tree", "range"]).select(
        "tree", (F.col("place") + F.col("shift")).alias("rank"), "width", "hash", "item")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One nested ``node`` for each block of ranked nodes. Levels above a tree's root change nothing."""
    digits = [f"digit_{level}" for level in range(LEVELS)]
    rows = nodes.select("tree", F.shiftright("rank", LEVELS).alias("block"), "width",
                        *[F.shiftright("rank", level).bitwiseAND(1).alias(digit) for level, digit in enumerate(digits)],
                        F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for level, digit in enumerate(digits):
        rows = rows.groupBy("tree", "block", "width", *digits[level + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("run"))
        below = F.col("run.node")
        joined = F.when(F.col("width") > 1 << level, F.sha2(F.array_join(below.hash, ""), 256)).otherwise(below[0].hash)
        rows = rows.withColumn("node", F.struct(joined.alias("hash"), below.alias("below"))).drop("run")
    return rows


def _leaves(node: Column, width: Column, proof: Column, level: int) -> Column:
    """All leaves under ``node``, each with the steps from it up to the end of ``proof``."""
    if not level:
        return F.array(F.struct(node.hash.alias("hash"), node.item.alias("item"), proof.alias("proof")))

    def descend(child: Column, place: Column) -> Column:
        step = F.struct(F.when(place == 1, node.below[0].hash).otherwise("").alias("left"),
                        F.when((place == 0) & (F.size(node.below) == 2), F.get(node.below, F.lit(1)).hash).otherwise("").alias("right"))
        steps = F.filter(F.array(step), lambda _: width > 1 << (level - 1))
        return _leaves(child, width, F.concat(steps, proof), level - 1)

    return F.flatten(F.transform(node.below, descend))


def _trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``tree``, ``hash``, ``item``, ``root`` and ``proof`` of ranked nodes, and the ``root`` of each ``tree``."""
    blocks = materialize(_blocks(nodes), work_dir(nodes.sparkSession, "tree_blocks"))
    if (blocks.agg(F.max("width")).first()[0] or 0) <= 1 << LEVELS:
        roots = blocks.select("tree", F.col("node.hash").alias("root"))
        above = blocks.select("*", F.col("node.hash").alias("root"),
                              F.array().cast("array<struct<left: string, right: string>>").alias("above"))
    else:
        upper, roots = _trees(blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("width") / (1 << LEVELS)).alias("width"),
                                            F.col("node.hash").alias("hash"), F.col("block").alias("item")))
        above = blocks.join(upper.select("tree", F.col("item").alias("block"), "root", F.col("proof").alias("above")), ["tree", "block"])
    found = above.select("tree", "root", F.explode(_leaves(F.col("node"), F.col("width"), F.col("above"), LEVELS)).alias("leaf"))
    return found.select("tree", "leaf.hash", "leaf.item", "root", "leaf.proof"), roots


def manifest(documents: DataFrame, received: Mapping[str, Column] | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row.

    ``documents`` has the columns of ``COLUMNS``; others are ignored. Leaves stand
    by ``doc_id`` in the tree of their ``lang``, null first; rows that share an id
    stand by their hashes, and repeated rows are leaves of their own. ``proof`` has
    a step for each level, from the leaf to the root: the hashes to the left and
    to the right, empty where there is none. A table without rows has no root.

    ``received`` gives the values that a copy of the rows holds in some columns.
    ``folded_root`` is then where the copy's row and the proof lead, and
    ``verified`` whether that is the root.
    """
    copy = leaf_hash([(received or {}).get(c, F.col(c)) for c in COLUMNS]) if received else F.lit(None).cast("string")
    # Null comes before every language; the sign keeps the empty text apart from it.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    hashes = materialize(documents.select(tree.alias("tree"), F.col("doc_id"), leaf_hash([F.col(c) for c in COLUMNS]).alias("hash"),
                                          copy.alias("copy")), work_dir(documents.sparkSession, "leaf_hashes"))
    leaves, subroots = _trees(_ranked(hashes.select("tree", "doc_id", "hash", F.struct("doc_id", "copy").alias("item")), ["doc_id", "hash"]))
    top, _ = _trees(_ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), F.col("root").alias("hash")), ["item"]))
    top = top.select(F.col("item").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    rows = leaves.join(sized_broadcast(top), "tree").select(
        "item.doc_id", F.col("hash").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "rest").alias("proof"), "item.copy")
    if not received:
        return rows.drop("copy")
    return rows.withColumn("folded_root", fold(F.col("copy"), F.col("proof"))).withColumn(
        "verified", F.col("folded_root") == F.col("root")).drop("copy")
