"""Batches of a stream that change a stored table exactly once each, wherever a crash falls.

Replacing several partitions is not one step: a crash can leave some replaced and
others not. What a batch writes is therefore stored beside the table first. If the
batch comes again, its partitions are written from that copy, not worked out anew
from a half-changed table; and a batch that is recorded as written is skipped.

The copy (``_plan``) and the records (``_written``) lie in the table's folder, where
readers pass over names that begin with an underscore.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.sinks.writers import overwrite_partitions, write_replace

#: What a batch writes: rows, and the values of the partitions that they replace.
Plan = tuple[DataFrame, Sequence[str]]


def _place(spark: SparkSession, path: str) -> tuple:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _write_note(spark: SparkSession, path: str, note: object) -> None:
    """Store a small note; it appears under its name only when it is whole."""
    files, draft = _place(spark, f"{path}.draft")
    out = files.create(draft, True)
    out.write(json.dumps(note).encode())
    out.close()
    files.rename(draft, _place(spark, path)[1])


def _read_note(spark: SparkSession, path: str) -> object:
    """A stored note, or None."""
    files, place = _place(spark, path)
    if not files.exists(place):
        return None
    source = files.open(place)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()


def store_plan(spark: SparkSession, target: str, batch: str, plan: Callable[[], Plan]) -> list[str]:
    """Work out what ``batch`` writes and store it, unless that is done; return the partitions it replaces."""
    ready = f"{target}/_plan/ready-{batch}"
    values = _read_note(spark, ready)
    if values is not None:
        return values
    rows, values = plan()
    write_replace(rows, f"{target}/_plan/rows")
    _write_note(spark, ready, list(values))
    return list(values)


def planned_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the stored plan."""
    return spark.read.parquet(f"{target}/_plan/rows")


def apply_batch(spark: SparkSession, target: str, batch: str, plan: Callable[[], Plan], partition_col: str) -> None:
    """Replace the partitions of ``target`` that ``plan`` names by its rows, once for each name of a ``batch``.

    ``plan`` reads the table as the batch before left it. Partition values are texts.
    """
    record = f"{target}/_written/{batch}"
    if _read_note(spark, record) is not None:
        return
    values = store_plan(spark, target, batch, plan)
    if values:
        overwrite_partitions(planned_rows(spark, target), target, partition_col, values)
    _write_note(spark, record, values)
