"""From raw documents to a training mix, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables; its result is stored and is the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.contamination import benchmark_overlaps
from tripflow.llm.identifiers import redact
from tripflow.llm.mixing import mix_sources
from tripflow.llm.near_duplicates import near_duplicates
from tripflow.llm.quality import good_documents
from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text, neither poor nor toxic."""
    return docs.join(good_documents(docs, load_table(spark, sf_dir, "labels")).select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles."""
    return docs.join(near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaks = benchmark_overlaps(docs, load_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def hide_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix itself: a row for each whole ``copy`` of a document, and one cut to as many words as a last copy gives."""
    taken = mix_sources(docs).filter("copies > 0 or part > 0").select(
        "doc_id", "copies", "part", F.explode(F.expr("sequence(1, copies + if(part > 0, 1, 0))")).alias("copy"))
    words = F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), "")
    text = F.when(F.col("copy") > F.col("copies"), cut).otherwise(F.col("row.text"))
    return docs.drop("copy").select(F.struct("*").alias("row")).join(taken, F.col("row.doc_id") == F.col("doc_id")).select(
        F.col("row").withField("text", text).alias("row"), "copy").select("row.*", "copy")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", hide_identifiers),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = load_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), work_dir(spark, f"stage_{number}"))
    return docs
