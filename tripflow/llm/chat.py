"""Training text from chat conversations, with a loss mask over the assistant's words.

Turns of one role that follow each other share one block::

    <|im_start|>assistant
    first text<|im_sep|>second text<|im_end|>

Texts and roles cannot forge these marks: ``<|`` inside them, also with
backslashes between the two signs, gets one backslash more, and reading back
takes it away. Everything is a Spark expression over the collected turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.files import load_table

START, SEPARATOR, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|line|>"
LOSS_ROLE = "assistant"

_STATE = ("struct<chars: bigint, role: string, pieces: array<string>, "
          "loss: array<struct<start: bigint, end: bigint>>>")


def escape(text: Column) -> Column:
    """``text`` in which no mark of the template occurs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, null first, ties by role and
    text, so the result does not depend on row order; repeated rows are
    repeated turns. Null roles and texts count as empty. ``loss_spans`` holds
    the code points of ``formatted`` (end exclusive) that an assistant's
    texts cover, one span for each text. A table without rows gives none.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn"),
        F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE)).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
        (F.col("role") == LOSS_ROLE).alias("loss")).alias("turn"))
    collected = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def add(state: Column, turn: Column) -> Column:
        head = (F.when(state.role.isNull(), F.concat(F.lit(START), turn.role, F.lit("\n")))
                .when(state.role == turn.role, F.lit(SEPARATOR))
                .otherwise(F.concat(F.lit(END + START), turn.role, F.lit("\n"))))
        start = state.chars + F.length(head)
        end = start + F.length(turn.text)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("chars"), turn.role.alias("role"),
                        F.concat(state.pieces, F.array(head, turn.text)).alias("pieces"),
                        F.when(turn.loss, F.concat(state.loss, span)).otherwise(state.loss).alias("loss")).cast(_STATE)

    empty = F.struct(F.lit(0), F.lit(None), F.array(), F.array()).cast(_STATE)
    merged = collected.select("conv_id", F.aggregate("turns", empty, add).alias("merged"))
    return merged.select("conv_id", F.concat(F.array_join("merged.pieces", ""), F.lit(END)).alias("formatted"),
                         F.col("merged.loss").alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation, as an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(LINE), F.lit("\n")))
        texts = F.split(F.substr(block, F.length(head) + 2), r"<\|im_sep\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.end - s.start)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the output.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over role, line feed,
    text and line feed of each turn, ``loss_chars`` and ``loss_sha256`` of the
    texts under the loss mask, and ``formatted_chars``.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The training text and loss mask of every conversation of the table."""
    return format_conversations(load_table(spark, root, "conversations"))
