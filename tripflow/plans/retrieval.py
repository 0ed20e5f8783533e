"""Retrieval over documentation chunks: embed, find the nearest chunks, build prompts.

Nearest-chunk search is exact. Questions are dealt over blocks and chunks over
shards of bounded size, and every block meets every shard in a task of its own,
which scores them with one matrix product and keeps only each question's best
``k``. A final per-question ranking merges those few candidates, so no
question-chunk pair is ever materialised as a row and no vector passes through
Spark's driver.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

# Questions and chunks that meet in one task, about.
QUESTION_BLOCK, CHUNK_SHARD = 2048, 8192
# Questions of a block whose scores are held at a time: some 4 MB for a shard, and a few copies.
SCORED_AT_ONCE = 64

CANDIDATE_SCHEMA = "question_id bigint, chunk_id bigint, score double"

Embedder = Callable[[Sequence[str]], np.ndarray]


def hashed_bag_of_words(dim: int = 64) -> Embedder:
    """Offline default model: signed hashed word counts, L2-normalised to unit length."""
    token = re.compile(r"[a-z0-9]+")

    def embed(texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for i, text in enumerate(texts):
            for word in token.findall((text or "").lower()):
                h = zlib.crc32(word.encode())
                out[i, h % dim] += 1.0 if (h >> 16) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norms == 0, 1.0, norms)

    return embed


def embed_texts(df: DataFrame, text_col: str, embed: Embedder | None = None,
                out_col: str = "embedding") -> DataFrame:
    """Add an ``array<float>`` embedding of ``text_col`` computed by ``embed`` on Arrow batches."""
    model = embed or hashed_bag_of_words()

    @pandas_udf(ArrayType(FloatType()))
    def run(texts: pd.Series) -> pd.Series:
        vectors = model(texts.tolist())
        return pd.Series([v.astype(np.float32).tolist() for v in vectors])

    return df.withColumn(out_col, run(F.col(text_col)))


def _best_of_shard(k: int):
    """Scores one block of questions against one shard of chunks."""

    def score(questions: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
        if questions.empty or chunks.empty:
            return pd.DataFrame({"question_id": [], "chunk_id": [], "score": []})
        chunks = chunks.sort_values("chunk_id")  # so that a stable order by score puts smaller ids first
        asked, held = (np.stack(side["embedding"].to_numpy()).astype(np.float64) for side in (questions, chunks))
        lengths, parts = np.linalg.norm(held, axis=1), []
        for at in range(0, len(asked), SCORED_AT_ONCE):
            some = asked[at:at + SCORED_AT_ONCE]
            with np.errstate(divide="ignore", invalid="ignore"):
                scores = (some @ held.T) / np.outer(np.linalg.norm(some, axis=1), lengths)
            best = np.argsort(-np.where(np.isnan(scores), -np.inf, scores), axis=1, kind="stable")[:, :k]
            parts.append(pd.DataFrame({"question_id": np.repeat(questions["question_id"].to_numpy()[at:at + len(some)], best.shape[1]),
                                       "chunk_id": chunks["chunk_id"].to_numpy()[best.ravel()],
                                       "score": np.take_along_axis(scores, best, axis=1).ravel()}))
        return pd.concat(parts)

    return score


def _dealt(df: DataFrame, key: str, own: str, parts: int, other: str, others: int) -> DataFrame:
    """Rows dealt over ``parts`` parts, each row once for every part of the other side."""
    return df.select(key, "embedding", F.pmod(F.xxhash64(key), F.lit(parts)).alias(own),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))


def nearest_chunks(questions: DataFrame, chunks: DataFrame, k: int = 3) -> DataFrame:
    """Per question, the ``k`` chunks of highest cosine similarity (ties: smaller chunk id).

    Chunks with a NULL embedding take no part. Output: question_id, rank
    (1..k), chunk_id, score.
    """
    usable = chunks.filter(F.col("embedding").isNotNull())
    blocks, shards = (max(1, -(-df.count() // size)) for df, size in ((questions, QUESTION_BLOCK), (usable, CHUNK_SHARD)))
    asked = _dealt(questions, "question_id", "block", blocks, "shard", shards)
    held = _dealt(usable, "chunk_id", "shard", shards, "block", blocks)
    candidates = asked.groupBy("block", "shard").cogroup(held.groupBy("block", "shard")).applyInPandas(
        _best_of_shard(k), CANDIDATE_SCHEMA)
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc_nulls_last(), F.col("chunk_id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("question_id", F.col("rank").cast("int"), "chunk_id", "score")


def build_prompts(questions: DataFrame, hits: DataFrame, chunks: DataFrame, system_message: str) -> DataFrame:
    """One prompt per question: system message, ranked context lines, then the question.

    Each question's context is at most ``k`` chunks, gathered with an ordered
    ``collect_list`` per question.
    """
    texts = hits.join(chunks.select("chunk_id", F.col("text").alias("_chunk_text")), "chunk_id", "inner")
    context = texts.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("_chunk_text")))).alias("_ctx"))
    lines = F.concat_ws("\n", F.transform(F.col("_ctx"), lambda x: F.concat(
        F.lit("["), x["rank"].cast("string"), F.lit("] "), x["_chunk_text"])))
    joined = questions.select("question_id", F.col("text").alias("_question")).join(context, "question_id", "left")
    prompt = F.concat(F.lit(system_message), F.lit("\n\nContext:\n"), F.coalesce(lines, F.lit("")),
                      F.lit("\n\nQuestion: "), F.col("_question"))
    return joined.select("question_id", prompt.alias("prompt"))
