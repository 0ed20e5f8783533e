"""Mixing sources to target weights, with a cap on how often a source repeats.

Targets come from water-filling: every source gets its weight's share of the
whole, sources above their cap are clamped to it, and what they leave is shared
out again by weight until no source is above. Documents are then repeated
whole, and a seeded choice of each source's documents once more, the last of
them in part, so that the source's words meet its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table

MAX_EPOCHS = 3
WEIGHT_CYCLE = (1, 2, 3)
SEED = 17
# Each source's documents are dealt at random over so many steps; only the
# step at which the source's target is met is put in order row by row.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``sources`` with ``weight``: the cycle's values by code point order of ``source``, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), place % len(cycle) + 1))


def capped_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with each one's ``target``.

    The targets add up to the total size. Each round clamps the sources whose
    share is above ``max_epochs`` times their size and raises the level of the
    others; two sums reach the driver.
    """
    cap, level, clamped = F.col("source_size") * max_epochs, 0.0, -1
    while True:
        over = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(over, cap)).alias("capped"),
                          F.sum(F.when(~over, F.col("weight"))).alias("free"), F.count_if(over).alias("n")).first()
        if not row.free or row.n == clamped:
            break
        level, clamped = (row.total - (row.capped or 0)) / row.free, row.n
    return sources.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight")))


def mix_sources(documents: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often each document is taken so that the sources meet their targets.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the
    source), ``copies`` (whole repetitions), ``part`` (words of one repetition
    more) and ``taken`` (all words the mix takes). In a source's seeded order
    the documents before the point where its target is met are taken once more
    in full, and the document at that point in part, so that a source's taken
    words are its target to the word. A null source is a source of its own; a
    document without words adds nothing. Reruns give the same mix; repeated
    rows are separate documents. A table without rows gives none.
    """
    spark = documents.sparkSession
    draw = F.xxhash64("doc_id", F.lit(seed))
    sized = materialize(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw"),
        F.pmod(draw, F.lit(STEPS)).cast("int").alias("step")), work_dir(spark, "sized_documents"))
    steps = materialize(sized.groupBy("source", "step").agg(F.sum("size").alias("step_size")),
                        work_dir(spark, "source_steps"))
    weighted = materialize(cyclic_weights(steps.groupBy("source").agg(F.sum("step_size").alias("source_size"))),
                           work_dir(spark, "source_weights"))
    targets = capped_targets(weighted, max_epochs).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))

    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    planned = steps.withColumn("before", F.coalesce(F.sum("step_size").over(before), F.lit(0))).join(
        targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    planned = planned.withColumn("met_here", (F.col("before") < F.col("rest"))
                                 & (F.col("rest") < F.col("before") + F.col("step_size")))
    planned = planned.withColumnsRenamed({"source": "of_source", "step": "of_step"})
    placed = sized.join(planned, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("step") == F.col("of_step")))

    inside = Window.partitionBy("source", "step").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    ordered = placed.filter("met_here").withColumn(
        "before", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    part = F.greatest(F.lit(0), F.least("size", F.round("rest").cast("long") - F.col("before")))
    return ordered.unionByName(placed.filter(~F.col("met_here"))).select(
        "doc_id", "size", "source_size", "target", F.col("whole").cast("int").alias("copies"),
        part.cast("long").alias("part"), (F.col("size") * F.col("whole") + part).cast("long").alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents, sources weighing 1, 2, 3 in turn and repeating three times at most."""
    return mix_sources(load_table(spark, root, "documents"))
