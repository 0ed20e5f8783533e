"""Rows on their way into Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.filters import bitmap, contains

BATCH_BYTES = 8 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` (bigint) and ``text``, handed over in batches of a few megabytes.

    Spark bounds Arrow batches by rows and bytes; its default of 64 MB is more
    than a Python worker should hold several copies of.
    """
    conf = documents.sparkSession.conf
    if int(conf.get(_SETTING).removesuffix("b")) > BATCH_BYTES:
        conf.set(_SETTING, f"{BATCH_BYTES}b")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def texts_with(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ids are in ``ids``, and few others; the scan drops the rest."""
    wanted = bitmap(ids, "doc_id")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(contains(wanted.value, batch.column("doc_id").to_numpy())))

    return documents.mapInArrow(keep, "doc_id bigint, text string")


def texts_beside(documents: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """All documents with ``column`` of ``rows``, which has one row an id; null where there is none.

    Only texts whose id may be in ``rows`` are moved for it.
    """
    wanted = bitmap(rows, "doc_id")

    def part(inside: bool) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(contains(wanted.value, batch.column("doc_id").to_numpy()) == inside))

        return documents.mapInArrow(keep, "doc_id bigint, text string")

    none = F.lit(None).cast(rows.schema[column].dataType).alias(column)
    return part(True).join(rows, "doc_id", "left").select("doc_id", "text", column).unionByName(
        part(False).select("doc_id", "text", none))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 20) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of about ``rows`` rows, cut only where the key changes."""

    def tables() -> Iterator[pa.Table]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (kept and kept[-1].column(key)[-1].as_py() != keys[0]):
                yield pa.Table.from_batches([*kept, batch.slice(0, last)])
                kept = [batch.slice(last)]
            else:
                kept.append(batch)
        if kept:
            yield pa.Table.from_batches(kept)

    for table in tables():
        keys, at = table[key].to_numpy(), 0
        while at < len(keys):
            end = int(np.searchsorted(keys, keys[min(at + rows, len(keys)) - 1], side="right"))
            yield table.slice(at, end - at)
            at = end
