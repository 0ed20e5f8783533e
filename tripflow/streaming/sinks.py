"""Streaming sinks and runners.

* ``start_upsert``: window results in update mode, upserted by key into a
  Parquet table partitioned by window day. Update mode emits each changed
  window's full running value from the checkpointed state, so replaying a
  batch after a failure writes the same values again: the sink is idempotent.
* ``start_append``: every row appended to a Parquet table through Spark's file
  sink, whose commit log makes a restart neither lose nor repeat rows.
* ``start_sessions``: events merged into the stored sessions near them batch by
  batch, so late events extend or join sessions already written. What a batch
  writes is stored before the table changes, so a crash loses and doubles nothing.
* ``start_complete``: a running aggregate rewritten whole each batch.

All runners take a ``checkpoint`` folder (offsets, window state and commit
log) and a trigger; ``available_now=True`` drains what is available and stops.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.sinks.batches import Plan, apply_batch
from tripflow.sinks.writers import (in_partitions, materialize, merge_upsert, overwrite_partitions, partition_values, table_exists,
                                    write_replace)
from tripflow.streaming import windows as win

# Default trigger interval of long-running jobs.
PROCESSING_INTERVAL = "10 seconds"
WINDOW_DAY = "window_day"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    """Wait for an ``availableNow`` run to drain; a continuous run is returned running."""
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def upsert_batch(batch: DataFrame, target: str, key: Sequence[str], time_col: str = "window_start") -> None:
    """Replace the sink rows sharing ``key`` with the batch's rows; insert the rest. The batch is worked out once."""
    keyed = batch.withColumn(WINDOW_DAY, F.date_format(F.col(time_col), "yyyy-MM-dd")).persist()
    merge_upsert(keyed, target, key=list(key), partition_by=[WINDOW_DAY])
    keyed.unpersist()


def start_upsert(windows: DataFrame, target: str, key: Sequence[str], checkpoint: str,
                 available_now: bool = False, interval: str = PROCESSING_INTERVAL) -> StreamingQuery:
    """Run a windowed aggregation in update mode into a keyed table."""
    writer = (windows.writeStream.outputMode("update")
              .foreachBatch(lambda batch, _batch_id: upsert_batch(batch, target, key))
              .option("checkpointLocation", checkpoint))
    return finish(_trigger(writer, available_now, interval).start(), available_now)


def start_append(rows: DataFrame, target: str, checkpoint: str, available_now: bool = False,
                 interval: str = PROCESSING_INTERVAL) -> StreamingQuery:
    """Append every row to a Parquet table (exactly once across restarts)."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", target))
    return finish(_trigger(writer, available_now, interval).start(), available_now)


def start_complete(aggregate: DataFrame, target: str, checkpoint: str, available_now: bool = False,
                   interval: str = PROCESSING_INTERVAL) -> StreamingQuery:
    """Run a global aggregate in complete mode, replacing the target table each batch."""
    writer = (aggregate.writeStream.outputMode("complete")
              .foreachBatch(lambda batch, _batch_id: write_replace(batch, target))
              .option("checkpointLocation", checkpoint))
    return finish(_trigger(writer, available_now, interval).start(), available_now)


SESSION_COLUMNS = ["window_start", "window_end", "pulocationid", "num_trips"]


def batch_name(checkpoint: str, batch_id: int) -> str:
    """Names a batch of one stream; a stream with a new checkpoint counts its batches anew."""
    return f"{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"


def plan_sessions(fresh: DataFrame, target: str, gap: str) -> Plan:
    """What new sessions make of the stored ones: the rows of every day on which a session changes.

    A stored session changes if it lies within ``gap`` of a new one. Candidates
    are matched by zone and hour, so a busy zone costs no more than the sessions
    near the new events. Days are those on which sessions begin.
    """
    spark, pause = fresh.sparkSession, F.expr(f"INTERVAL {gap}")
    day = F.date_format("window_start", "yyyy-MM-dd").alias(WINDOW_DAY)
    first, latest, days = fresh.agg(F.min("start"), F.max("last"), F.collect_set(F.date_format("start", "yyyy-MM-dd"))).first()
    if not table_exists(spark, target) or not days:
        return win.sessions_from_intervals(fresh, gap).select("*", day), days
    stored = spark.read.parquet(target).select(
        F.col("pulocationid").cast("bigint").alias("key"), F.col("window_start").alias("start"),
        (F.col("window_end") - pause).alias("last"), F.col("num_trips").alias("n"),
        F.date_format(WINDOW_DAY, "yyyy-MM-dd").alias(WINDOW_DAY))

    def hours(start: str, last: str) -> Column:
        return F.explode(F.sequence(F.date_trunc("hour", F.col(start) - pause), F.date_trunc("hour", F.col(last) + pause),
                                    F.expr("INTERVAL 1 HOUR"))).alias("hour")

    new = fresh.select("key", F.col("start").alias("new_start"), F.col("last").alias("new_last"), hours("start", "last"))
    around = stored.filter((F.col("last") >= F.lit(first) - pause) & (F.col("start") <= F.lit(latest) + pause))
    near = (F.col("start") <= F.col("new_last") + pause) & (F.col("last") >= F.col("new_start") - pause)
    changed = around.select("*", hours("start", "last")).join(new, ["key", "hour"]).filter(near).select(stored.columns).distinct()
    days = sorted({*days, *partition_values(changed, WINDOW_DAY)})
    merged = win.merge_intervals(changed.drop(WINDOW_DAY).unionByName(fresh), ["key"], gap)
    kept = stored.filter(in_partitions(WINDOW_DAY, days)).join(changed, ["key", "start"], "left_anti").select(merged.columns)
    return win.sessions_from_intervals(merged.unionByName(kept), gap).select("*", day), days


def new_sessions(batch: DataFrame, target: str, gap: str) -> DataFrame:
    """The sessions of one batch by itself, as intervals, stored beside ``target``."""
    known = batch.filter(F.col("event_time").isNotNull() & F.col("pu_location_id").isNotNull())
    return materialize(win.merge_intervals(win.event_intervals(known, "pu_location_id"), ["key"], gap), f"{target}/_plan/new")


def merge_session_batch(batch: DataFrame, name: str, target: str, gap: str) -> None:
    """Merge one batch of events into the stored sessions, once for each ``name``, also after a crash while writing."""
    apply_batch(batch.sparkSession, target, name, lambda: plan_sessions(new_sessions(batch, target, gap), target, gap), WINDOW_DAY)


def start_sessions(events: DataFrame, target: str, checkpoint: str, gap: str = "5 minutes",
                   available_now: bool = False, interval: str = PROCESSING_INTERVAL) -> StreamingQuery:
    """Sessionize a stream of events into a table keyed by (window_start, window_end, zone)."""
    writer = (events.select("pu_location_id", "event_time").writeStream.outputMode("append")
              .foreachBatch(lambda batch, batch_id: merge_session_batch(batch, batch_name(checkpoint, batch_id), target, gap))
              .option("checkpointLocation", checkpoint))
    return finish(_trigger(writer, available_now, interval).start(), available_now)


def refresh_surges(batch: DataFrame, quarters: str, target: str) -> None:
    """Store changed quarter counts, then work out anew every day whose surges they can change.

    A count belongs to windows of its own day, of the last hour before it and of
    the 24 hours after it, so three days. Their partitions are replaced whole:
    a window that is no surge any more leaves no row. A batch that comes again
    writes the same.
    """
    spark = batch.sparkSession
    counts = batch.persist()
    changed = [r[0] for r in counts.select(F.to_date("window_start")).distinct().collect()]
    if changed:
        upsert_batch(counts, quarters, ["window_start", "pu_location_id"])

        def around(reach: int) -> list[str]:
            return sorted({str(day + dt.timedelta(days=n)) for day in changed for n in range(-reach, reach + 1)})

        known = spark.read.parquet(quarters).filter(in_partitions(WINDOW_DAY, around(2)))
        found = win.surges(known).withColumn(WINDOW_DAY, F.date_format("window_start", "yyyy-MM-dd"))
        overwrite_partitions(found.filter(in_partitions(WINDOW_DAY, around(1))), target, WINDOW_DAY, around(1))
    counts.unpersist()


def start_surges(rides: DataFrame, quarters: str, target: str, checkpoint: str, available_now: bool = False,
                 interval: str = PROCESSING_INTERVAL) -> StreamingQuery:
    """Keep a table of demand surges that late messages add to and withdraw from; ``quarters`` holds the counts behind it."""
    writer = (win.quarter_counts(rides).writeStream.outputMode("update")
              .foreachBatch(lambda batch, _batch_id: refresh_surges(batch, quarters, target))
              .option("checkpointLocation", checkpoint))
    return finish(_trigger(writer, available_now, interval).start(), available_now)


def read_sessions(spark, target: str) -> DataFrame:
    """The session table without its storage partition."""
    return spark.read.parquet(target).select(*SESSION_COLUMNS)


def empty_if_absent(spark, target: str, columns: Sequence[str], ddl: str) -> DataFrame:
    """The table at ``target``, or an empty one when a stream produced no rows."""
    if table_exists(spark, target):
        return spark.read.parquet(target).select(*columns)
    return spark.createDataFrame([], ddl)
