"""Rows that must not get lost or doubled: NULL partitions, repeated loads, broken messages, stored topics."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tripflow.plans.loads import insert_new_rows
from tripflow.sinks.writers import merge_upsert, replace_interval
from tripflow.sources.paged import fetch_pages
from tripflow.sources.topics import TOPIC_SCHEMA, read_topic
from tripflow.streaming.messages import decode


def test_upsert_keeps_rows_of_a_null_partition(spark, tmp_path):
    target, schema = str(tmp_path / "t"), "id int, day string, v int"
    merge_upsert(spark.createDataFrame([(1, None, 1), (2, None, 1), (3, "a", 1)], schema), target, ["id"], ["day"])
    merge_upsert(spark.createDataFrame([(2, None, 2)], schema), target, ["id"], ["day"])
    assert sorted((r.id, r.v) for r in spark.read.parquet(target).collect()) == [(1, 1), (2, 2), (3, 1)]


def test_reload_of_trips_without_pickup_time_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("a", None), ("b", "2019-01-02 03:00:00")], "unique_row_id string, t string").select(
        "unique_row_id", F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"))
    for _ in range(2):
        insert_new_rows(rows, str(tmp_path / "t"), "yellow")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_broken_messages_are_invalid(spark):
    # Made-up messages: one good, then single quotes, text after the object, and a number that is none.
    good = json.dumps({"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": 9.0,
                       "tpep_pickup_datetime": 1_760_000_000_000})
    values = [good, good.replace('"', "'"), good + " x", good.replace("9.0", "Infinity"), good + "," + good]
    rows = spark.createDataFrame([(i, "rides", 0, v) for i, v in enumerate(values)],
                                 "msg_offset long, topic string, msg_partition int, value string").withColumn(
        "msg_timestamp", F.current_timestamp())
    assert [r.is_valid for r in decode(rows).orderBy("msg_offset").collect()] == [True, False, False, False, False]


def test_topic_folder_by_uri(spark, tmp_path):
    row = spark.range(3).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA))
    row.write.parquet(str(tmp_path / "topic.parquet"))
    assert read_topic(spark, f"file://{tmp_path}/topic.parquet").count() == 3


def test_all_pages_are_fetched(spark):
    pages = fetch_pages(spark, lambda n: "[1]" if n <= 30 else "[]", wave=8)
    assert pages.count() == 30


def test_loads_without_rows_leave_a_readable_table(spark, tmp_path):
    trips = spark.createDataFrame([("a", "2019-01-02 03:00:00")], "unique_row_id string, t string").select(
        "unique_row_id", F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"))
    days = trips.withColumn("day", F.col("tpep_pickup_datetime").cast("date"))
    for rows in (0, 1):
        insert_new_rows(trips.limit(rows), str(tmp_path / "month"), "yellow")
        replace_interval(days.limit(rows), str(tmp_path / "interval"), "tpep_pickup_datetime",
                         "2019-01-01 00:00:00", "2019-02-01 00:00:00", "day")
        assert spark.read.parquet(str(tmp_path / "month")).count() == rows
        assert spark.read.parquet(str(tmp_path / "interval")).select(days.columns).count() == rows
