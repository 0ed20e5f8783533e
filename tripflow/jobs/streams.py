"""Streaming jobs over the ride topic.

The topic (``{root}/ride_messages.parquet``, or a Kafka source on a cluster)
is read as a stream from the earliest offset. Each registered job drains what
is available (``availableNow``), writes its sink and returns the sink's
contents; with ``available_now=False`` the same jobs run continuously on a
10-second trigger. Sinks and checkpoints live in fresh folders under the
session's shared work folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table
from tripflow.sources.topics import read_topic
from tripflow.streaming import messages as msg
from tripflow.streaming import sinks
from tripflow.streaming import windows as win

log = logging.getLogger(__name__)

PUBLISH_MONTH = "2019-10"
REPLAY_FROM = dt.datetime(2025, 10, 20, tzinfo=dt.timezone.utc)
TOP_K = 3
SESSION_GAP = "5 minutes"
WATERMARK_DELAYS = [5, 60, 300, 1800, 3600, 21600, 86400]  # seconds

REVENUE_COLUMNS = ["window_start", "PULocationID", "num_trips", "total_revenue"]
REVENUE_DDL = "window_start timestamp, PULocationID int, num_trips bigint, total_revenue double"
COUNT_COLUMNS = ["window_start", "pulocationid", "num_trips"]
COUNT_DDL = "window_start timestamp, pulocationid int, num_trips bigint"
TIP_COLUMNS = ["window_start", "total_tip"]
TIP_DDL = "window_start timestamp, total_tip double"
SLIDING_COLUMNS = ["window_start", "window_end", "PULocationID", "num_trips", "total_revenue"]
SLIDING_DDL = ("window_start timestamp, window_end timestamp, PULocationID int, num_trips bigint, "
               "total_revenue double")
SESSION_DDL = "window_start timestamp, window_end timestamp, pulocationid int, num_trips bigint"
SURGE_COLUMNS = ["window_start", "window_end", "pu_location_id", "num_trips", "prior_day_trips"]
SURGE_DDL = "window_start timestamp, window_end timestamp, pu_location_id int, num_trips bigint, prior_day_trips bigint"
PASS_THROUGH_COLUMNS = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime"]
PASS_THROUGH_DDL = ("PULocationID int, DOLocationID int, trip_distance double, total_amount double, "
                    "pickup_datetime timestamp")


def topic_path(root: str) -> str:
    return f"{root.rstrip('/')}/ride_messages.parquet"


def ride_stream(spark: SparkSession, source: str, topic: str | None = None, start=None) -> DataFrame:
    """Valid decoded messages of one topic, or of both, as a stream."""
    stream = read_topic(spark, source, stream=True, start=start or "earliest")
    return msg.valid_messages(stream, topic)


# ---------------------------------------------------------------- batch decode and publish

def publish(messages: DataFrame, target: str, bootstrap: str | None = None) -> None:
    """Write (topic, value) messages to their topics.

    With ``bootstrap`` the messages go to Kafka; otherwise to one folder of
    JSON Lines per topic standing in for it. Rows are rebalanced by topic, so
    a busy topic is still written by many tasks.
    """
    if bootstrap:
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save()
        return
    (messages.hint("rebalance", "topic").write.mode("overwrite").partitionBy("topic")
     .option("ignoreNullFields", "false").json(target))



def ride_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages of both topics as typed rows; invalid ones written to a quarantine table."""
    topic = read_topic(spark, topic_path(root))
    materialize(msg.quarantined(topic), work_dir(spark, "ride_quarantine"))
    return msg.valid_messages(topic)


def ride_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages of either topic that do not match their schema: offset, topic, broker time, raw value."""
    return msg.quarantined(read_topic(spark, topic_path(root)))


def watermark_delay_study(spark: SparkSession, root: str) -> DataFrame:
    """Messages and revenue that hourly zone windows would lose at watermark delays from five seconds to a day."""
    rides = msg.decode(read_topic(spark, topic_path(root))).filter("is_valid")
    return win.losses_by_delay(rides, WATERMARK_DELAYS)


def ride_message_publish(spark: SparkSession, root: str) -> DataFrame:
    """October 2019 green and yellow trips published as JSON messages to files standing in for topics."""
    green = load_table(spark, root, "green_trips").filter(F.col("source_file") == f"green_tripdata_{PUBLISH_MONTH}.csv")
    yellow = load_table(spark, root, "yellow_trips").filter(
        F.col("source_file") == f"yellow_tripdata_{PUBLISH_MONTH}.csv")
    published = msg.encode_green(green).unionByName(msg.encode_yellow(yellow))
    target = work_dir(spark, "published_rides")
    publish(published, target)
    stored = spark.read.schema("value string, topic string").json(target)
    sent, offered = stored.count(), green.count() + yellow.count()
    log.info("published %d ride messages; %d rows rejected for missing fields", sent, offered - sent)
    return spark.read.schema("value string, topic string").json(target).select("topic", "value")


# ---------------------------------------------------------------- stream runs

def pass_through_run(spark: SparkSession, source: str, target: str, checkpoint: str, start=None,
                     available_now: bool = True) -> DataFrame:
    """Append every valid 'rides' message, pickup time as a UTC instant, to ``target``."""
    rides = ride_stream(spark, source, msg.YELLOW_TOPIC, start).select(
        F.col("pu_location_id").alias("PULocationID"), F.col("do_location_id").alias("DOLocationID"),
        "trip_distance", "total_amount", F.col("event_time").alias("pickup_datetime"))
    sinks.start_append(rides, target, checkpoint, available_now=available_now)
    return sinks.empty_if_absent(spark, target, PASS_THROUGH_COLUMNS, PASS_THROUGH_DDL)


def ride_pass_through(spark: SparkSession, root: str) -> DataFrame:
    """Every valid 'rides' message passed through to a sink table."""
    return pass_through_run(spark, topic_path(root), work_dir(spark, "rides_sink"),
                            work_dir(spark, "rides_sink-checkpoint"))


def stream_replay_from_time(spark: SparkSession, root: str) -> DataFrame:
    """'rides' messages stamped from 2025-10-20 00:00 UTC on, passed through to a new sink."""
    return pass_through_run(spark, topic_path(root), work_dir(spark, "rides_replay_sink"),
                            work_dir(spark, "rides_replay-checkpoint"), start=REPLAY_FROM)


def revenue_run(spark: SparkSession, source: str, target: str, checkpoint: str,
                available_now: bool = True) -> DataFrame:
    """Hourly trips and revenue per zone from 'rides', upserted by (window_start, PULocationID)."""
    windows = win.tumbling_revenue(ride_stream(spark, source, msg.YELLOW_TOPIC), "1 hour")
    sinks.start_upsert(windows, target, ["window_start", "PULocationID"], checkpoint, available_now)
    return sinks.empty_if_absent(spark, target, REVENUE_COLUMNS, REVENUE_DDL)


def tumbling_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Hourly zone revenue table after the whole 'rides' stream; late messages correct it."""
    return revenue_run(spark, topic_path(root), work_dir(spark, "hourly_zone_revenue"),
                       work_dir(spark, "hourly_zone_revenue-checkpoint"))


def tumbling_zone_revenue_final(spark: SparkSession, root: str, delay: str = "5 seconds") -> DataFrame:
    """Hourly zone revenue, each window written once when the watermark passes it; later rows dropped."""
    rides = ride_stream(spark, topic_path(root), msg.YELLOW_TOPIC).withWatermark("event_time", delay)
    windows = win.tumbling_revenue(rides, "1 hour")
    target = work_dir(spark, "hourly_zone_revenue_final")
    sinks.start_append(windows, target, work_dir(spark, "hourly_zone_revenue_final-checkpoint"),
                       available_now=True)
    return sinks.empty_if_absent(spark, target, REVENUE_COLUMNS, REVENUE_DDL)


def tumbling_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute trip counts per zone from 'green-trips', upserted by window and zone."""
    windows = win.tumbling_counts(ride_stream(spark, topic_path(root), msg.GREEN_TOPIC), "5 minutes")
    target = work_dir(spark, "green_5min_counts")
    sinks.start_upsert(windows, target, ["window_start", "pulocationid"],
                       work_dir(spark, "green_5min_counts-checkpoint"), available_now=True)
    return sinks.empty_if_absent(spark, target, COUNT_COLUMNS, COUNT_DDL)


def hourly_tip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tip totals over all zones from 'green-trips', upserted by window."""
    windows = win.tumbling_tips(ride_stream(spark, topic_path(root), msg.GREEN_TOPIC), "1 hour")
    target = work_dir(spark, "green_hourly_tips")
    sinks.start_upsert(windows, target, ["window_start"], work_dir(spark, "green_hourly_tips-checkpoint"),
                       available_now=True)
    return sinks.empty_if_absent(spark, target, TIP_COLUMNS, TIP_DDL)


def sliding_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """One-hour windows sliding every 15 minutes: trips and revenue per zone from 'rides'."""
    windows = win.sliding_revenue(ride_stream(spark, topic_path(root), msg.YELLOW_TOPIC), "1 hour", "15 minutes")
    target = work_dir(spark, "sliding_zone_revenue")
    sinks.start_upsert(windows, target, ["window_start", "window_end", "PULocationID"],
                       work_dir(spark, "sliding_zone_revenue-checkpoint"), available_now=True)
    return sinks.empty_if_absent(spark, target, SLIDING_COLUMNS, SLIDING_DDL)


def session_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Green pickup sessions per zone (a pause over five minutes ends one), late messages merged in."""
    target = work_dir(spark, "green_sessions")
    sinks.start_sessions(ride_stream(spark, topic_path(root), msg.GREEN_TOPIC), target,
                         work_dir(spark, "green_sessions-checkpoint"), SESSION_GAP, available_now=True)
    if not sinks.table_exists(spark, target):
        return spark.createDataFrame([], SESSION_DDL)
    return sinks.read_sessions(spark, target)


def surge_run(spark: SparkSession, source: str, base: str, available_now: bool = True) -> DataFrame:
    """Demand surges over both topics, kept in tables under ``base``; return those that hold now."""
    sinks.start_surges(ride_stream(spark, source), f"{base}/quarters", f"{base}/surges", f"{base}/checkpoint", available_now)
    return sinks.empty_if_absent(spark, f"{base}/surges", SURGE_COLUMNS, SURGE_DDL)


def zone_surge_windows(spark: SparkSession, root: str) -> DataFrame:
    """Zones and hours with at least three times the demand of the day before, after the whole stream."""
    return surge_run(spark, topic_path(root), work_dir(spark, "zone_surges"))


def running_ride_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid green messages and those over five miles, counted until the topic is drained."""
    green = ride_stream(spark, topic_path(root), msg.GREEN_TOPIC)
    counts = green.agg(F.count(F.lit(1)).alias("total_trips"),
                       F.count_if(F.col("trip_distance") > 5.0).alias("trips_over_5"))
    target = work_dir(spark, "green_running_counts")
    sinks.start_complete(counts, target, work_dir(spark, "green_running_counts-checkpoint"), available_now=True)
    return sinks.empty_if_absent(spark, target, ["total_trips", "trips_over_5"],
                                 "total_trips bigint, trips_over_5 bigint")


# ---------------------------------------------------------------- reports over window tables

def window_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly window of the zone revenue table: zones, trips and revenue."""
    return win.window_summary(tumbling_zone_revenue(spark, root))


def busiest_zone_windows(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest five-minute zone windows of the green stream."""
    return win.top_k(tumbling_zone_counts(spark, root), "num_trips", ["window_start", "pulocationid"], TOP_K)


def longest_zone_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The three green pickup sessions with the most trips."""
    return win.top_k(session_zone_counts(spark, root), "num_trips", ["window_start", "pulocationid"], TOP_K)


def best_tip_hours(spark: SparkSession, root: str) -> DataFrame:
    """The three hours with the largest green tip totals."""
    return win.top_k(hourly_tip_totals(spark, root), "total_tip", ["window_start"], TOP_K)


# ---------------------------------------------------------------- the same questions as SQL (DuckDB)
# Validity is decided from each field's JSON type, independently of Spark's parser.

def _int_ok(field: str) -> str:
    return (f"(json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string(value, '$.{field}') AS INTEGER) IS NOT NULL)")


def _long_ok(field: str) -> str:
    return f"(json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT'))"


def _num_ok(field: str) -> str:
    return f"(json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"


def _iso_ok(field: str) -> str:
    return (f"(json_type(value, '$.{field}') = 'VARCHAR' AND regexp_full_match("
            f"json_extract_string(value, '$.{field}'), '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"AND try_strptime(json_extract_string(value, '$.{field}'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)")


def _optional(field: str, check: str) -> str:
    return f"(coalesce(json_type(value, '$.{field}'), 'NULL') = 'NULL' OR {check})"


_GREEN_OK = " AND ".join([
    _int_ok("PULocationID"), _iso_ok("lpep_pickup_datetime"),
    _optional("lpep_dropoff_datetime", _iso_ok("lpep_dropoff_datetime")),
    _optional("DOLocationID", _int_ok("DOLocationID")), _optional("passenger_count", _int_ok("passenger_count")),
    *[_optional(f, _num_ok(f)) for f in ("trip_distance", "tip_amount", "total_amount")]])
_RIDES_OK = " AND ".join([
    _int_ok("PULocationID"), _long_ok("tpep_pickup_datetime"),
    _optional("DOLocationID", _int_ok("DOLocationID")),
    *[_optional(f, _num_ok(f)) for f in ("trip_distance", "total_amount")]])

RIDE_MESSAGE_DECODE_SQL = f"""
WITH j AS (
  SELECT * FROM ride_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
v AS (
  SELECT * FROM j
  WHERE (topic = '{msg.GREEN_TOPIC}' AND {_GREEN_OK}) OR (topic = '{msg.YELLOW_TOPIC}' AND {_RIDES_OK}))
SELECT msg_offset, topic,
       CASE WHEN topic = '{msg.GREEN_TOPIC}'
            THEN strptime(json_extract_string(value, '$.lpep_pickup_datetime'), '%Y-%m-%dT%H:%M:%S')
            ELSE epoch_ms(CAST(json_extract(value, '$.tpep_pickup_datetime') AS BIGINT)) END AS event_time,
       CASE WHEN topic = '{msg.GREEN_TOPIC}'
            THEN strptime(json_extract_string(value, '$.lpep_dropoff_datetime'), '%Y-%m-%dT%H:%M:%S') END
         AS dropoff_time,
       CAST(json_extract(value, '$.PULocationID') AS INTEGER) AS pu_location_id,
       CAST(json_extract(value, '$.DOLocationID') AS INTEGER) AS do_location_id,
       CASE WHEN topic = '{msg.GREEN_TOPIC}' THEN CAST(json_extract(value, '$.passenger_count') AS INTEGER) END
         AS passenger_count,
       CAST(json_extract(value, '$.trip_distance') AS DOUBLE) AS trip_distance,
       CASE WHEN topic = '{msg.GREEN_TOPIC}' THEN CAST(json_extract(value, '$.tip_amount') AS DOUBLE) END
         AS tip_amount,
       CAST(json_extract(value, '$.total_amount') AS DOUBLE) AS total_amount
FROM v
"""

WATERMARK_DELAY_STUDY_SQL = f"""
WITH m AS (SELECT r.*, MAX(event_time) OVER (PARTITION BY r.topic ORDER BY msg_timestamp, msg_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM ({RIDE_MESSAGE_DECODE_SQL}) r JOIN (SELECT msg_offset, msg_timestamp FROM ride_messages) USING (msg_offset)),
d AS (SELECT unnest({WATERMARK_DELAYS}) AS delay_seconds),
l AS (SELECT *, coalesce(date_trunc('hour', event_time) + INTERVAL 1 HOUR <= latest - to_seconds(delay_seconds), FALSE) AS lost FROM m, d)
SELECT topic, delay_seconds, COUNT(*) AS messages, COUNT(*) FILTER (lost) AS lost_messages,
       coalesce(SUM(total_amount) FILTER (lost), 0) AS lost_amount,
       COUNT(DISTINCT (date_trunc('hour', event_time), pu_location_id)) FILTER (lost) AS short_windows
FROM l GROUP BY 1, 2
"""

RIDE_MESSAGE_QUARANTINE_SQL = f"""
SELECT msg_offset, topic, msg_timestamp, value FROM ride_messages
WHERE msg_offset NOT IN (SELECT msg_offset FROM ({RIDE_MESSAGE_DECODE_SQL}))
"""

_RIDES = f"(SELECT * FROM ({RIDE_MESSAGE_DECODE_SQL}) WHERE topic = '{msg.YELLOW_TOPIC}')"
_GREEN = f"(SELECT * FROM ({RIDE_MESSAGE_DECODE_SQL}) WHERE topic = '{msg.GREEN_TOPIC}')"

RIDE_PASS_THROUGH_SQL = f"""
SELECT pu_location_id AS PULocationID, do_location_id AS DOLocationID, trip_distance, total_amount,
       event_time AS pickup_datetime FROM {_RIDES}
"""

STREAM_REPLAY_FROM_TIME_SQL = f"""
SELECT pu_location_id AS PULocationID, do_location_id AS DOLocationID, trip_distance, total_amount,
       event_time AS pickup_datetime FROM {_RIDES} r
WHERE msg_offset IN (SELECT msg_offset FROM ride_messages
                     WHERE msg_timestamp >= TIMESTAMPTZ '{REPLAY_FROM.strftime("%Y-%m-%d %H:%M:%S")}+00')
"""

TUMBLING_ZONE_REVENUE_SQL = f"""
SELECT time_bucket(INTERVAL '1 hour', event_time) AS window_start, pu_location_id AS PULocationID,
       COUNT(*) AS num_trips, SUM(total_amount) AS total_revenue
FROM {_RIDES} GROUP BY 1, 2
"""

TUMBLING_ZONE_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL '5 minutes', event_time) AS window_start, pu_location_id AS pulocationid,
       COUNT(*) AS num_trips
FROM {_GREEN} GROUP BY 1, 2
"""

HOURLY_TIP_TOTALS_SQL = f"""
SELECT time_bucket(INTERVAL '1 hour', event_time) AS window_start, SUM(tip_amount) AS total_tip
FROM {_GREEN} GROUP BY 1
"""

SLIDING_ZONE_REVENUE_SQL = f"""
WITH w AS (
  SELECT time_bucket(INTERVAL '15 minutes', event_time) - INTERVAL (k * 15) MINUTE AS window_start,
         pu_location_id, total_amount
  FROM {_RIDES}, range(0, 4) AS r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pu_location_id AS PULocationID,
       COUNT(*) AS num_trips, SUM(total_amount) AS total_revenue
FROM w GROUP BY 1, 2, 3
"""

SESSION_ZONE_COUNTS_SQL = f"""
WITH e AS (SELECT pu_location_id AS z, event_time AS t FROM {_GREEN}),
f AS (SELECT z, t, CASE WHEN t - lag(t) OVER (PARTITION BY z ORDER BY t) <= INTERVAL 5 MINUTE
                        THEN 0 ELSE 1 END AS s FROM e),
g AS (SELECT z, t, SUM(s) OVER (PARTITION BY z ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT MIN(t) AS window_start, MAX(t) + INTERVAL 5 MINUTE AS window_end, z AS pulocationid,
       COUNT(*) AS num_trips
FROM g GROUP BY z, sid
"""

ZONE_SURGE_WINDOWS_SQL = f"""
WITH e AS (SELECT pu_location_id AS z, event_time AS t FROM ({RIDE_MESSAGE_DECODE_SQL})),
w AS (SELECT z, time_bucket(INTERVAL '15 minutes', t) - INTERVAL (k * 15) MINUTE AS s, COUNT(*) AS n
      FROM e, range(0, 4) AS r(k) GROUP BY 1, 2),
p AS (SELECT z, s, n, (SELECT COUNT(*) FROM e WHERE e.z = w.z AND t >= s - INTERVAL 24 HOUR AND t < s) AS before FROM w WHERE n >= 3)
SELECT s AS window_start, s + INTERVAL 1 HOUR AS window_end, z AS pu_location_id, n AS num_trips, before AS prior_day_trips
FROM p WHERE 8 * n >= before
"""

RUNNING_RIDE_COUNTS_SQL = f"""
SELECT COUNT(*) AS total_trips, COUNT(*) FILTER (WHERE trip_distance > 5.0) AS trips_over_5 FROM {_GREEN}
"""

WINDOW_SUMMARY_SQL = f"""
SELECT window_start, COUNT(*) AS zones, CAST(SUM(num_trips) AS BIGINT) AS trips,
       ROUND(SUM(total_revenue), 2) AS revenue
FROM ({TUMBLING_ZONE_REVENUE_SQL}) GROUP BY 1 ORDER BY 1
"""

BUSIEST_ZONE_WINDOWS_SQL = f"""
SELECT * FROM ({TUMBLING_ZONE_COUNTS_SQL}) ORDER BY num_trips DESC, window_start, pulocationid LIMIT {TOP_K}
"""

LONGEST_ZONE_SESSIONS_SQL = f"""
SELECT * FROM ({SESSION_ZONE_COUNTS_SQL}) ORDER BY num_trips DESC, window_start, pulocationid LIMIT {TOP_K}
"""

BEST_TIP_HOURS_SQL = f"""
SELECT * FROM ({HOURLY_TIP_TOTALS_SQL}) ORDER BY total_tip DESC NULLS LAST, window_start LIMIT {TOP_K}
"""
