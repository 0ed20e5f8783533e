"""Table writers and incremental merges for Parquet tables stored by path.

Plain Parquet has no MERGE, UPDATE or DELETE, so the merges here rewrite only
the partitions a batch touches, using dynamic partition overwrite: Spark
stages the new files of each touched partition and swaps them in at commit,
leaving every other partition alone. This is sound whenever the merge key
determines the partition (a trip id derived from the pickup time, a window
start, a report date). One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripflow.functions.columns import wall_clock

log = logging.getLogger(__name__)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def keep_readable(df: DataFrame, path: str, partition_col: str, day: str = "1970-01-01") -> None:
    """Give a table that was written without rows its columns: an empty file in the partition of ``day``."""
    if not table_exists(df.sparkSession, path):
        df.sparkSession.createDataFrame([], df.drop(partition_col).schema).write.mode("overwrite").parquet(
            f"{path}/{partition_col}={day}")


def write_replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace the table at ``path`` with ``df``."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create the table if absent and add rows; duplicates are kept."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def _spread_by(df: DataFrame, partition_col: str) -> DataFrame:
    """Group rows by their storage partition before a partitioned write.

    The rebalance hint hash-partitions on the partition column, so each day
    (or month) is written by few tasks into few files, while adaptive
    execution splits a partition that one hot value makes too large and
    merges small ones. It needs no sampling pass over the input.
    """
    return df.hint("rebalance", partition_col)


def write_partitioned(df: DataFrame, path: str, partition_col: str, cluster_by: Sequence[str] = (),
                      mode: str = "overwrite", dynamic: bool = False) -> None:
    """Partition by ``partition_col`` and sort rows within each partition by ``cluster_by``.

    Sorting clusters values inside each file, so row-group statistics let
    filters on the clustered columns skip data.
    """
    keys = [partition_col, *cluster_by]
    out = _spread_by(df, partition_col).sortWithinPartitions(*keys)
    w = out.write.mode(mode).partitionBy(partition_col)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def write_repartitioned(df: DataFrame, path: str, n: int) -> None:
    """Rewrite a table as ``n`` evenly sized files (round-robin repartition)."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines (one record per line, so the output splits); NULL fields kept."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, infer: bool = True) -> None:
    """Convert a (gzip) CSV to Parquet; an existing output is left as it is."""
    spark.read.csv(src, header=True, inferSchema=infer).write.mode("ignore").parquet(dst)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 10_000, properties: dict[str, str] | None = None) -> None:
    """Replace (or append to) a database table, sending rows in batches."""
    props = dict(properties or {})
    (df.write.mode(mode).option("batchsize", batch_size)
     .option("truncate", "false").jdbc(url, table, properties=props))


def file_size_profile(spark: SparkSession, path: str, suffix: str = ".parquet") -> DataFrame:
    """File count and mean size (bytes and MiB) of the data files of a table."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
             .option("recursiveFileLookup", "true").load(path).select("path", "length"))
    return files.agg(F.count("*").alias("file_count"),
                     F.avg("length").alias("avg_file_bytes"),
                     (F.avg("length") / F.lit(1024 * 1024)).alias("avg_file_mb"))


def merge_insert_only(source: DataFrame, target_path: str, key: str,
                      partition_by: Sequence[str] = ()) -> None:
    """Insert source rows whose ``key`` is not yet in the target; append them.

    Matching is against the target only: repeats inside one batch are all
    inserted, and reloading the same batch adds nothing.
    """
    spark = source.sparkSession
    if table_exists(spark, target_path):
        existing = spark.read.parquet(target_path).select(key).distinct()
        source = source.join(existing, key, "left_anti")
    write_append(source, target_path, partition_by)


def partition_values(df: DataFrame, column: str) -> list:
    """The different values of a partition column, NULL included; there are as many as folders, so few."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_partitions(column: str, values: Sequence) -> Column:
    """Condition that keeps the partitions of ``values``; as it compares with literals, no other is listed or read."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def merge_upsert(source: DataFrame, target_path: str, key: Sequence[str],
                 partition_by: Sequence[str]) -> None:
    """Replace target rows that share ``key`` with a source row; insert the rest.

    Only the partitions the source touches are read and rewritten: their values
    are listed first. ``source`` is thus evaluated more than once; pass a stored
    or persisted frame if that is dear. ``key`` must determine the partition
    (the first of ``partition_by``; rows are sorted by the others). New source
    columns are appended to the table; rows of untouched partitions read them
    as NULL.
    """
    spark = source.sparkSession
    key, partition_col = list(key), partition_by[0]
    if not table_exists(spark, target_path):
        write_partitioned(source, target_path, partition_col, cluster_by=partition_by[1:])
        return
    touched = partition_values(source, partition_col)
    if not touched:
        return
    in_touched = spark.read.option("mergeSchema", "true").parquet(target_path).filter(in_partitions(partition_col, touched))
    # Keys match NULL-safely, so a NULL key is replaced like any other value.
    incoming = source.select(*[F.col(k).alias(f"_new_{k}") for k in key])
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in key])
    kept = in_touched.join(incoming, same_key, "left_anti")
    merged = kept.unionByName(source, allowMissingColumns=True)
    write_partitioned(merged, target_path, partition_col, cluster_by=partition_by[1:],
                      mode="overwrite", dynamic=True)


def overwrite_partitions(rows: DataFrame, target_path: str, partition_col: str, values: Sequence) -> None:
    """Make ``rows`` all that the partitions of ``values`` hold; one without rows is replaced by an empty file."""
    left = {str(v) for v in partition_values(rows, partition_col)}
    write_partitioned(rows, target_path, partition_col, mode="overwrite", dynamic=True)
    empty = rows.sparkSession.createDataFrame([], rows.drop(partition_col).schema)
    for value in sorted(str(v) for v in values if v is not None and str(v) not in left):
        log.info("partition %s=%s is left without rows", partition_col, value)
        empty.write.mode("overwrite").parquet(f"{target_path}/{partition_col}={value}")


def replace_interval(source: DataFrame, target_path: str, column: str,
                     start: dt.datetime | dt.date, end: dt.datetime | dt.date,
                     partition_col: str, staging_path: str | None = None) -> None:
    """Delete the target's rows with ``column`` in ``[start, end)``, then insert ``source``.

    The target is partitioned by ``partition_col`` (the calendar day of
    ``column``). Days of the interval are rewritten as (old rows outside the
    interval) plus new rows; a day left with no rows is replaced by an empty
    file, so deleted rows never reappear. With ``staging_path`` the batch is
    stored there first, so its plan runs once for both the day listing and the
    write.
    """
    spark = source.sparkSession
    lo, hi = wall_clock(start), wall_clock(end)
    if not table_exists(spark, target_path):
        write_partitioned(source, target_path, partition_col)
        keep_readable(source, target_path, partition_col)
        return
    if staging_path:
        source = materialize(source, staging_path)
    target = spark.read.option("mergeSchema", "true").parquet(target_path)
    lo_day, hi_day = lo.cast("date"), hi.cast("date")
    in_days = (F.col(partition_col) >= lo_day) & (F.col(partition_col) <= hi_day)
    kept = target.filter(in_days).filter(~((F.col(column) >= lo) & (F.col(column) < hi))
                                         | F.col(column).isNull())
    merged = kept.unionByName(source, allowMissingColumns=True)
    days = {*partition_values(target.filter(in_days), partition_col), *partition_values(source, partition_col)}
    overwrite_partitions(merged, target_path, partition_col, list(days))


def delete_insert(source: DataFrame, target_path: str, key: str) -> None:
    """Delete every target row whose ``key`` value occurs in ``source``, then insert ``source``.

    The key need not be unique. The target is partitioned by ``key``, so the
    delete is exactly the replacement of the partitions the source touches.
    """
    spark = source.sparkSession
    if not table_exists(spark, target_path):
        write_partitioned(source, target_path, key)
        return
    write_partitioned(source, target_path, key, mode="overwrite", dynamic=True)


def rows_after_high_water(source: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Source rows strictly later than the target's maximum ``column``.

    All rows on a first load (no target, or a target with no rows). Rows at
    or before the high-water mark are skipped even when the target lacks them.
    """
    if target is None:
        return source
    mark = target.agg(F.max(column)).scalar()
    return source.filter(mark.isNull() | (F.col(column) > mark))


def append_new_columns(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union with columns aligned by name; columns new to either side are NULL on the other."""
    return target.unionByName(source, allowMissingColumns=True)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a table at ``path`` (replacing it) and return the stored table.

    Later steps then read the written files instead of recomputing the plan,
    which also cuts the lineage a lost executor would have to replay.
    """
    write_replace(df, path, partition_by)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)
