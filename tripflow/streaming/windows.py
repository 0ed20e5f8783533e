"""Event-time window aggregations and sessionization.

The tumbling and sliding aggregations accept a batch or a streaming
DataFrame unchanged. Sessions are computed by merging intervals: each event
is an interval ``[t, t]``; intervals of one zone closer than the gap merge.
Merging is done in two levels (within hour buckets, then across buckets) so a
busy zone is split over many tasks before its few long sessions are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.functions.columns import wall_clock_to_instant


def with_event_time(df: DataFrame, column: str = "event_time", delay: str = "5 seconds") -> DataFrame:
    """Declare ``column`` as event time with a watermark trailing the latest event by ``delay``.

    Wall-clock (``timestamp_ntz``) columns are read as UTC instants first,
    since watermarks need instants.
    """
    if dict(df.dtypes)[column] == "timestamp_ntz":
        df = df.withColumn(column, wall_clock_to_instant(column))
    return df.withWatermark(column, delay)


def _window_cols(size: str, slide: str | None, time_col: str) -> Column:
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def tumbling_revenue(rides: DataFrame, size: str = "1 hour", time_col: str = "event_time") -> DataFrame:
    """Trip count and revenue per window and pickup zone."""
    g = rides.groupBy(_window_cols(size, None, time_col).alias("w"),
                      F.col("pu_location_id").alias("PULocationID"))
    return g.agg(F.count(F.lit(1)).alias("num_trips"), F.sum("total_amount").alias("total_revenue")) \
        .select(F.col("w.start").alias("window_start"), "PULocationID", "num_trips", "total_revenue")


def tumbling_counts(rides: DataFrame, size: str = "5 minutes", time_col: str = "event_time") -> DataFrame:
    """Trip count per window and pickup zone."""
    g = rides.groupBy(_window_cols(size, None, time_col).alias("w"),
                      F.col("pu_location_id").alias("pulocationid"))
    return g.agg(F.count(F.lit(1)).alias("num_trips")) \
        .select(F.col("w.start").alias("window_start"), "pulocationid", "num_trips")


def tumbling_tips(rides: DataFrame, size: str = "1 hour", time_col: str = "event_time") -> DataFrame:
    """Tip total per window over all zones (NULL when every tip is NULL)."""
    g = rides.groupBy(_window_cols(size, None, time_col).alias("w"))
    return g.agg(F.sum("tip_amount").alias("total_tip")) \
        .select(F.col("w.start").alias("window_start"), "total_tip")


def sliding_revenue(rides: DataFrame, size: str = "1 hour", slide: str = "15 minutes",
                    time_col: str = "event_time") -> DataFrame:
    """Trip count and revenue per pickup zone in overlapping windows."""
    g = rides.groupBy(_window_cols(size, slide, time_col).alias("w"),
                      F.col("pu_location_id").alias("PULocationID"))
    return g.agg(F.count(F.lit(1)).alias("num_trips"), F.sum("total_amount").alias("total_revenue")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "PULocationID", "num_trips", "total_revenue")


def quarter_counts(rides: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Trips per pickup zone and quarter of an hour."""
    g = rides.groupBy(_window_cols("15 minutes", None, time_col).alias("w"), "pu_location_id")
    return g.agg(F.count(F.lit(1)).alias("num_trips")).select(F.col("w.start").alias("window_start"), "pu_location_id", "num_trips")


def surges(quarters: DataFrame, least: int = 3, factor: int = 3) -> DataFrame:
    """One-hour windows, one each quarter of an hour, with ``factor`` times the zone's mean hour of the 24 hours before.

    ``quarters`` are the zone's ``quarter_counts``, of the day before the first
    window on. Windows need ``least`` trips. A zone has 96 quarters a day however
    many trips it has, so both sums run over few rows.
    """
    count = quarters.select("pu_location_id", F.unix_seconds("window_start").alias("at"), F.col("num_trips").alias("n"))
    starts = count.select("pu_location_id", F.explode(F.sequence(F.col("at") - 2700, F.col("at"), F.lit(900))).alias("at"), F.lit(0).alias("n"))
    zone = Window.partitionBy("pu_location_id").orderBy("at")
    both = count.unionByName(starts.distinct()).groupBy("pu_location_id", "at").agg(F.sum("n").alias("n"))
    sums = both.select("pu_location_id", F.timestamp_seconds("at").alias("window_start"), F.timestamp_seconds(F.col("at") + 3600).alias("window_end"),
                       F.sum("n").over(zone.rangeBetween(0, 2700)).alias("num_trips"),
                       F.coalesce(F.sum("n").over(zone.rangeBetween(-86400, -1)), F.lit(0)).alias("prior_day_trips"))
    return sums.filter((F.col("num_trips") >= least) & (F.col("num_trips") * 24 >= F.col("prior_day_trips") * factor)).select(
        "window_start", "window_end", "pu_location_id", "num_trips", "prior_day_trips")


def _merge_pass(intervals: DataFrame, keys: Sequence[str], gap: str) -> DataFrame:
    """One merge pass: within each ``keys`` group, intervals within ``gap`` of the running end join."""
    w = Window.partitionBy(*keys).orderBy("start", "last")
    reach = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = reach.isNull() | (F.col("start") > reach + F.expr(f"INTERVAL {gap}"))
    session = F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (intervals.withColumn("_sid", session)
            .groupBy(*keys, "_sid")
            .agg(F.min("start").alias("start"), F.max("last").alias("last"), F.sum("n").alias("n"))
            .drop("_sid"))


def merge_intervals(intervals: DataFrame, keys: Sequence[str], gap: str,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Merge ``(keys, start, last, n)`` intervals whose distance is at most ``gap``.

    First within fixed time buckets (spreading a busy key over many tasks),
    then across buckets; merging is associative, so the result equals one
    global pass. After the first pass a bucket holds at most
    ``bucket / gap + 1`` sessions per key (13 per hour for a 5-minute gap),
    so the second pass per key is bounded by the time span covered, however
    many events a busy key has.
    """
    bucket = F.floor(F.unix_seconds(F.col("start")) / bucket_seconds)
    local = _merge_pass(intervals.withColumn("_bucket", bucket), [*keys, "_bucket"], gap).drop("_bucket")
    return _merge_pass(local, keys, gap)


def event_intervals(events: DataFrame, key_col: str, time_col: str = "event_time") -> DataFrame:
    """Each event as a one-point interval of weight 1."""
    return events.select(F.col(key_col).alias("key"), F.col(time_col).alias("start"),
                         F.col(time_col).alias("last"), F.lit(1).cast("bigint").alias("n"))


def sessions_from_intervals(merged: DataFrame, gap: str, key_name: str = "pulocationid") -> DataFrame:
    """Session rows: first event, last event plus the gap, key, event count."""
    return merged.select(F.col("start").alias("window_start"),
                         (F.col("last") + F.expr(f"INTERVAL {gap}")).alias("window_end"),
                         F.col("key").cast("int").alias(key_name), F.col("n").cast("bigint").alias("num_trips"))


def session_counts(rides: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Sessions per pickup zone over a batch: a pause longer than ``gap`` ends a session."""
    merged = merge_intervals(event_intervals(rides.filter(F.col("event_time").isNotNull()),
                                             "pu_location_id"), ["key"], gap)
    return sessions_from_intervals(merged, gap)


def top_k(df: DataFrame, measure: str, tie_breakers: Sequence[str], k: int = 3) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties by ``tie_breakers`` ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc() for c in tie_breakers]).limit(k)


def window_summary(windows: DataFrame) -> DataFrame:
    """Per window: zones with trips, trips and revenue (half away from zero, 2 places)."""
    return (windows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("zones"), F.sum("num_trips").cast("bigint").alias("trips"),
        F.round(F.sum(F.col("total_revenue").cast("decimal(38,10)")), 2).cast("double").alias("revenue"))
        .orderBy("window_start"))


def losses_by_delay(messages: DataFrame, delays: Sequence[int]) -> DataFrame:
    """What hourly zone windows lose at each watermark delay, in seconds, per topic.

    A message is lost if its window ends at or before the latest event time of
    the messages before it, less the delay. The latest event time is carried
    over from hour to hour of broker time, so no task reads a whole topic.
    """
    hour = 3_600_000_000
    order = ["msg_timestamp", "msg_offset"]
    timed = messages.select("topic", *order, "pu_location_id", "total_amount", F.unix_micros("event_time").alias("at"),
                            F.expr(f"unix_micros(msg_timestamp) div {hour}").alias("read_in"))
    before = Window.partitionBy("topic").orderBy("read_in").rowsBetween(Window.unboundedPreceding, -1)
    carried = timed.groupBy("topic", "read_in").agg(F.max("at").alias("latest")).select(
        "topic", "read_in", F.max("latest").over(before).alias("carried"))
    within = Window.partitionBy("topic", "read_in").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") - F.pmod("at", F.lit(hour)) + hour
    late = timed.join(carried, ["topic", "read_in"]).select(
        "topic", "pu_location_id", "total_amount", end.alias("end"),
        (F.greatest("carried", F.max("at").over(within)) - end).alias("late_by"))

    def losses(delay: int) -> Column:
        lost = F.col("late_by") >= delay * 1_000_000
        return F.struct(F.lit(delay).cast("long").alias("delay_seconds"), F.count(F.lit(1)).alias("n"),
                        F.count_if(lost).alias("lost"), F.sum(F.when(lost, F.col("total_amount"))).alias("amount"))

    windows = late.groupBy("topic", "end", "pu_location_id").agg(F.array(*map(losses, delays)).alias("losses"))
    return windows.select("topic", F.inline("losses")).groupBy("topic", "delay_seconds").agg(
        F.sum("n").alias("messages"), F.sum("lost").alias("lost_messages"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("lost_amount"), F.count_if(F.col("lost") > 0).alias("short_windows"))
