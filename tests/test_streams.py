"""Ride messages and streaming windows: SQL statements, stream-equals-batch and late data."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripflow.jobs import streams as job
from tripflow.session import work_dir
from tripflow.sinks import batches
from tripflow.sources.topics import TOPIC_SCHEMA, read_topic
from tripflow.streaming import messages as msg
from tripflow.streaming import sinks
from tripflow.streaming import windows as win

CASES = [
    (job.ride_message_decode, job.RIDE_MESSAGE_DECODE_SQL),
    (job.ride_message_quarantine, job.RIDE_MESSAGE_QUARANTINE_SQL),
    (job.watermark_delay_study, job.WATERMARK_DELAY_STUDY_SQL),
    (job.ride_pass_through, job.RIDE_PASS_THROUGH_SQL),
    (job.stream_replay_from_time, job.STREAM_REPLAY_FROM_TIME_SQL),
    (job.tumbling_zone_revenue, job.TUMBLING_ZONE_REVENUE_SQL),
    (job.tumbling_zone_counts, job.TUMBLING_ZONE_COUNTS_SQL),
    (job.hourly_tip_totals, job.HOURLY_TIP_TOTALS_SQL),
    (job.sliding_zone_revenue, job.SLIDING_ZONE_REVENUE_SQL),
    (job.session_zone_counts, job.SESSION_ZONE_COUNTS_SQL),
    (job.zone_surge_windows, job.ZONE_SURGE_WINDOWS_SQL),
    (job.running_ride_counts, job.RUNNING_RIDE_COUNTS_SQL),
    (job.window_summary, job.WINDOW_SUMMARY_SQL),
    (job.busiest_zone_windows, job.BUSIEST_ZONE_WINDOWS_SQL),
    (job.longest_zone_sessions, job.LONGEST_ZONE_SESSIONS_SQL),
    (job.best_tip_hours, job.BEST_TIP_HOURS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_matches_sql_statement_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def _topic(spark, rows, folder):
    """Write made-up topic files, one per list of (offset, topic, ts, value)."""
    for i, part in enumerate(rows):
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/segment={i:04d}")


def _green(offset, second, zone=7, minute=0):
    t = dt.datetime(2024, 1, 1, 0, minute, second)
    body = {"lpep_pickup_datetime": t.strftime("%Y-%m-%dT%H:%M:%S"), "PULocationID": zone, "tip_amount": 1.0}
    return (offset, msg.GREEN_TOPIC, 0, dt.datetime(2024, 1, 1, 1, 0, offset), json.dumps(body))


def test_decode_rejects_bad_messages(spark):
    # Made-up messages: valid, quoted number, misspelled key, broken JSON, NULL value, float id.
    values = ['{"PULocationID": 5, "lpep_pickup_datetime": "2025-10-01T00:00:00", "trip_distance": 1.5}',
              '{"PULocationID": 5, "lpep_pickup_datetime": "2025-10-01T00:00:00", "trip_distance": "1.5"}',
              '{"PULocationId": 5, "lpep_pickup_datetime": "2025-10-01T00:00:00"}',
              '{"PULocationID": 5, "lpep_pickup_datet',
              None,
              '{"PULocationID": 5.0, "lpep_pickup_datetime": "2025-10-01T00:00:00"}',
              '{"PULocationID": 5, "lpep_pickup_datetime": "2025-10-01 00:00:00"}']
    df = spark.createDataFrame([(i, msg.GREEN_TOPIC, 0, dt.datetime(2025, 10, 1), v) for i, v in enumerate(values)],
                               TOPIC_SCHEMA)
    assert [r["msg_offset"] for r in msg.valid_messages(df).collect()] == [0]
    assert sorted(r["msg_offset"] for r in msg.quarantined(df).collect()) == [1, 2, 3, 4, 5, 6]


def test_encode_then_decode_round_trip(spark, sf001):
    green = spark.read.parquet(f"{sf001}/green_trips.parquet").filter(F.col("source_file").endswith("2019-10.csv"))
    encoded = msg.encode_green(green)
    topic = encoded.withColumns({"msg_offset": F.monotonically_increasing_id(), "msg_partition": F.lit(0),
                                 "msg_timestamp": F.current_timestamp()})
    decoded = msg.valid_messages(topic.select(*[f.name for f in TOPIC_SCHEMA.fields]))
    assert decoded.count() == encoded.count() > 0
    keys = set(json.loads(encoded.first()["value"]))
    assert keys == set(msg.GREEN_FIELDS)


def test_late_rows_dropped_after_close_but_corrected_in_update_mode(spark):
    base = work_dir(spark, "test_late_topic")
    _topic(spark, [[_green(1, 7)], [_green(2, 30)], [_green(3, 41)], [_green(4, 4)]], base)
    stream = msg.valid_messages(read_topic(spark, base, stream=True, max_files_per_trigger=1))
    final = work_dir(spark, "test_late_final")
    windows = win.tumbling_counts(stream.withWatermark("event_time", "5 seconds"), "10 seconds")
    sinks.start_append(windows, final, work_dir(spark, "test_late_final-ckpt"), available_now=True)
    first = [r for r in spark.read.parquet(final).collect() if r["window_start"].second == 0]
    assert [r["num_trips"] for r in first] == [1]
    corrected = work_dir(spark, "test_late_upsert")
    sinks.start_upsert(win.tumbling_counts(stream, "10 seconds"), corrected, ["window_start", "pulocationid"],
                       work_dir(spark, "test_late_upsert-ckpt"), available_now=True)
    first = [r for r in spark.read.parquet(corrected).collect() if r["window_start"].second == 0]
    assert [r["num_trips"] for r in first] == [2]


def test_sessions_exact_gap_and_late_merge(spark):
    # Made-up pickups at 00:00:00, 00:05:00, 00:10:01, then a late one at 00:07:30 joining both sessions.
    base = work_dir(spark, "test_session_topic")
    _topic(spark, [[_green(1, 0, minute=0), _green(2, 0, minute=5)], [_green(3, 1, minute=10)],
                   [_green(4, 30, minute=7)]], base)
    target = work_dir(spark, "test_sessions")
    stream = msg.valid_messages(read_topic(spark, base, stream=True, max_files_per_trigger=1))
    sinks.start_sessions(stream, target, work_dir(spark, "test_sessions-ckpt"), "5 minutes", available_now=True)
    got = sorted((r["window_start"].minute, r["num_trips"]) for r in sinks.read_sessions(spark, target).collect())
    assert got == [(0, 4)]
    batch = win.session_counts(msg.valid_messages(read_topic(spark, base)).filter(F.col("msg_offset") < 4))
    assert sorted(r["num_trips"] for r in batch.collect()) == [1, 2]


def test_session_stream_in_many_batches_equals_batch(spark, sf0001):
    topic = spark.read.parquet(f"{sf0001}/ride_messages.parquet")
    base = work_dir(spark, "test_session_batches")
    topic.withColumn("segment", F.date_format("msg_timestamp", "yyyy-MM-dd")).write.partitionBy("segment").parquet(base)
    target = work_dir(spark, "test_session_batches_sink")
    stream = msg.valid_messages(read_topic(spark, base, stream=True, max_files_per_trigger=3), msg.GREEN_TOPIC)
    sinks.start_sessions(stream, target, work_dir(spark, "test_session_batches-ckpt"), available_now=True)
    got = sinks.read_sessions(spark, target)
    expected = win.session_counts(msg.valid_messages(topic, msg.GREEN_TOPIC))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_publish_month_messages(spark, odd):
    from tests.compare import duckdb_rows
    out = job.ride_message_publish(spark, odd)
    _, rows = duckdb_rows(odd, f"""
        SELECT (SELECT COUNT(*) FROM green_trips WHERE source_file = 'green_tripdata_{job.PUBLISH_MONTH}.csv'
                  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND trip_distance IS NOT NULL
                  AND total_amount IS NOT NULL AND lpep_pickup_datetime IS NOT NULL
                  AND lpep_dropoff_datetime IS NOT NULL),
               (SELECT COUNT(*) FROM yellow_trips WHERE source_file = 'yellow_tripdata_{job.PUBLISH_MONTH}.csv'
                  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND trip_distance IS NOT NULL
                  AND total_amount IS NOT NULL)""")
    counts = {r["topic"]: r["count"] for r in out.groupBy("topic").count().collect()}
    assert counts.get(msg.GREEN_TOPIC, 0) == rows[0][0] and counts.get(msg.YELLOW_TOPIC, 0) == rows[0][1]
    for r in out.collect():
        fields = set(json.loads(r["value"]))
        assert fields == set(msg.GREEN_FIELDS if r["topic"] == msg.GREEN_TOPIC else msg.YELLOW_FIELDS)


def test_tolerated_lateness_counts_in_final_window(spark):
    # Made-up events: second 7, then second 4 (within the 5-second delay), then second 30 closing window 0.
    base = work_dir(spark, "test_tolerated_topic")
    _topic(spark, [[_green(1, 7)], [_green(2, 4)], [_green(3, 30)]], base)
    stream = msg.valid_messages(read_topic(spark, base, stream=True, max_files_per_trigger=1))
    final = work_dir(spark, "test_tolerated_final")
    windows = win.tumbling_counts(stream.withWatermark("event_time", "5 seconds"), "10 seconds")
    sinks.start_append(windows, final, work_dir(spark, "test_tolerated_final-ckpt"), available_now=True)
    first = [r["num_trips"] for r in spark.read.parquet(final).collect() if r["window_start"].second == 0]
    assert first == [2]


def test_pass_through_restart_neither_loses_nor_repeats(spark, sf0001):
    topic = spark.read.parquet(f"{sf0001}/ride_messages.parquet")
    split = F.col("msg_timestamp") < F.lit("2025-10-15T00:00:00Z").cast("timestamp")
    base = work_dir(spark, "test_pass_restart_topic")
    target, ckpt = work_dir(spark, "test_pass_restart"), work_dir(spark, "test_pass_restart-ckpt")
    topic.filter(split).write.parquet(f"{base}/segment=0")
    job.pass_through_run(spark, base, target, ckpt)
    topic.filter(~split).write.parquet(f"{base}/segment=1")
    job.pass_through_run(spark, base, target, ckpt)
    again = job.pass_through_run(spark, base, target, ckpt)
    expected = msg.valid_messages(topic, msg.YELLOW_TOPIC)
    assert again.count() == expected.count()
    got = again.select("PULocationID", "pickup_datetime")
    want = expected.select(F.col("pu_location_id").alias("PULocationID"), F.col("event_time").alias("pickup_datetime"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _events(spark, *rows):
    return spark.createDataFrame([(zone, dt.datetime(2025, 10, day, hour, minute, tzinfo=dt.timezone.utc)) for zone, day, hour, minute in rows],
                                 "pu_location_id int, event_time timestamp")


@pytest.mark.parametrize("crash", ["before the write", "half-way", "after the write"])
def test_replayed_session_batch_loses_and_doubles_nothing(spark, crash):
    # Made-up pickups; the second batch joins two sessions over midnight in both zones, and leaves a day without any.
    target, gap = work_dir(spark, "test_crash"), "5 minutes"
    first = _events(spark, (2, 1, 23, 50), (3, 1, 23, 50), (2, 2, 0, 0), (3, 2, 0, 0), (2, 5, 1, 0))
    second = _events(spark, (2, 1, 23, 55), (3, 1, 23, 55), (3, 7, 1, 0))
    sinks.merge_session_batch(first, "a", target, gap)
    days = batches.store_plan(spark, target, "b", lambda: sinks.plan_sessions(sinks.new_sessions(second, target, gap), target, gap))
    if crash == "half-way":
        sinks.overwrite_partitions(batches.planned_rows(spark, target).filter(F.col(sinks.WINDOW_DAY) == days[0]), target, sinks.WINDOW_DAY, days[:1])
    elif crash == "after the write":
        sinks.overwrite_partitions(batches.planned_rows(spark, target), target, sinks.WINDOW_DAY, days)
    for _ in range(2):
        sinks.merge_session_batch(second, "b", target, gap)
        got, expected = sinks.read_sessions(spark, target), win.session_counts(first.unionByName(second))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_surges_in_many_batches_equal_one(spark, sf001):
    topic = spark.read.parquet(f"{sf001}/ride_messages.parquet")
    base = work_dir(spark, "test_surge_topic")
    late = F.col("msg_offset") % 5 == 0  # a fifth of the messages comes after all others
    for part, rows in enumerate([topic.filter(~late), topic.filter(late)]):
        rows.coalesce(1).write.parquet(f"{base}/part={part}")
    stream = msg.valid_messages(read_topic(spark, base, stream=True, max_files_per_trigger=1))
    out = work_dir(spark, "test_surges")
    sinks.start_surges(stream, f"{out}/quarters", f"{out}/surges", f"{out}/checkpoint", available_now=True)
    got = spark.read.parquet(f"{out}/surges").select(job.SURGE_COLUMNS)
    expected = win.surges(win.quarter_counts(msg.valid_messages(topic)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) and got.count() > 0
    assert not win.surges(win.quarter_counts(msg.valid_messages(topic.filter(~late)))).exceptAll(expected).isEmpty()
