"""Readers, writers, column functions and checks on small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.functions import columns as fc
from tripflow.operators import quality as q
from tripflow.operators import relational as rel
from tripflow.schemas import schema
from tripflow.session import work_dir
from tripflow.sinks import writers as w
from tripflow.sources import files as src
from tripflow.sources.paged import fetch_pages


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(_local(path)), exist_ok=True)
    with open(_local(path), "w") as fh:
        fh.write(text)
    return path


def test_typed_csv_maps_by_position_and_ignores_extra_fields(spark):
    base = work_dir(spark, "test_csv")
    path = _write_text(f"{base}/a.csv", "x,y,z\n1,2.5,extra\n3,,more\n")
    s = schema("id int, amount double")
    rows = src.read_csv_typed(spark, path, s, ignore_extra=True).collect()
    assert [(r["id"], r["amount"]) for r in rows] == [(1, 2.5), (3, None)]
    text = src.read_csv(spark, path, infer=False)
    assert dict(text.dtypes)["x"] == "string"


def test_csv_to_parquet_skips_existing_output(spark):
    base = work_dir(spark, "test_csv2pq")
    csv = _write_text(f"{base}/in.csv", "a\n1\n")
    w.csv_to_parquet(spark, csv, f"{base}/out")
    _write_text(f"{base}/in.csv", "a\n1\n2\n")
    w.csv_to_parquet(spark, csv, f"{base}/out")
    assert spark.read.parquet(f"{base}/out").count() == 1


def test_parquet_schema_drift_aligned_by_name(spark):
    base = work_dir(spark, "test_drift")
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{base}/m1")
    spark.createDataFrame([(2.5, 7)], "a double, b int").write.parquet(f"{base}/m2")
    out = src.read_parquet_by_name(spark, [f"{base}/m1", f"{base}/m2"])
    assert dict(out.dtypes)["a"] == "double"
    assert sorted((r["a"], r["b"]) for r in out.collect()) == [(1.0, None), (2.5, 7)]


def test_json_records_under_a_field(spark):
    base = work_dir(spark, "test_json")
    path = _write_text(f"{base}/doc.json", json.dumps({"products": [{"brand": "A", "price": 1.5},
                                                                   {"brand": "B"}]}))
    rows = src.read_json_records(spark, path, "products").collect()
    assert sorted((r["brand"], r["price"]) for r in rows) == [("A", 1.5), ("B", None)]


def test_provenance_and_time_unification(spark):
    base = work_dir(spark, "test_prov")
    spark.createDataFrame([(dt.datetime(2020, 1, 1, 1), dt.datetime(2020, 1, 1, 2))],
                          "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz") \
        .write.parquet(f"{base}/green_tripdata_2020-01")
    df = rel.add_provenance(spark.read.parquet(f"{base}/green_tripdata_2020-01"), run="r1")
    row = rel.unify_time_columns(df).collect()[0]
    assert row["filename"].endswith(".parquet") and row["run"] == "r1"
    assert row["pickup_datetime"] == dt.datetime(2020, 1, 1, 1)


def test_months_between_includes_both_ends():
    assert src.months_between("2019-11-05", "2020-02-01") == ["2019-11", "2019-12", "2020-01", "2020-02"]


def test_keep_columns_defaults_absent(spark):
    df = spark.createDataFrame([(1, "x")], "id int, brand string")
    assert rel.keep_columns(df, ["brand", "price"]).collect()[0].asDict() == {"brand": "x", "price": "N/A"}


def test_snake_case():
    assert rel.snake_case("PULocationID") == "pu_location_id"
    assert rel.snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert rel.snake_case("Fare_Amt") == "fare_amt"


def test_check_custom_and_sign(spark):
    spark.createDataFrame([(1,), (-2,), (None,)], "v int").createOrReplaceTempView("check_values")
    got = q.check_custom(spark, "SELECT COUNT(*) FROM check_values WHERE v < :lo", 0, lo=0).collect()[0]
    assert got["value"] == 1 and got["ok"] is False
    df = spark.table("check_values")
    assert q.check_sign(df, "v").count() == 1 and q.check_sign(df, "v", strict=True).count() == 1


def test_run_checks_counts_planted_defects(spark):
    # Made-up rows with one NULL id, one repeated id, one unknown service and one orphan zone.
    df = spark.createDataFrame([(1, "Green", 5), (1, "Yellow", 6), (None, "Blue", 99)],
                               "id int, service string, zone int")
    zones = spark.createDataFrame([(5,), (6,)], "location_id int")
    report = {(r["test"], r["column_name"]): r["failures"] for r in q.run_checks("m", df, [
        *q.not_null("id"), q.unique("id"), q.accepted_values("service", ["Green", "Yellow"]),
        q.relationships("zone", zones, "location_id"), q.unique_combination("id", "service")]).collect()}
    assert report == {("not_null", "id"): 1, ("unique", "id"): 1, ("accepted_values", "service"): 1,
                      ("relationships", "zone"): 1, ("unique_combination", "id,service"): 0}


def test_freshness_grades(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 12),)], "t timestamp_ntz")
    row = q.check_freshness(df, "t", "2021-01-02 00:00:00").collect()[0]
    assert row["age_hours"] == 12.0 and row["status"] == "pass"
    assert q.check_freshness(df, "t", "2021-01-03 00:00:01").collect()[0]["status"] == "warn"
    empty = spark.createDataFrame([], "t timestamp_ntz")
    assert q.check_freshness(empty, "t", "2021-01-02 00:00:00").collect()[0]["status"] == "error"


def test_high_water_keeps_only_later_rows(spark):
    target = spark.createDataFrame([(dt.datetime(2020, 1, 1, 10),)], "t timestamp_ntz")
    source = spark.createDataFrame([(dt.datetime(2020, 1, 1, 9),), (dt.datetime(2020, 1, 1, 10),),
                                    (dt.datetime(2020, 1, 1, 11),)], "t timestamp_ntz")
    assert [r["t"].hour for r in w.rows_after_high_water(source, target, "t").collect()] == [11]
    empty = spark.createDataFrame([], "t timestamp_ntz")
    assert w.rows_after_high_water(source, empty, "t").count() == 3


def test_upsert_replaces_and_appends_new_columns(spark):
    target = work_dir(spark, "test_upsert")
    first = spark.createDataFrame([("a", "2020-01", 1), ("b", "2020-02", 2)], "k string, p string, v int")
    w.merge_upsert(first, target, ["k"], ["p"])
    second = spark.createDataFrame([("a", "2020-01", 10, "x")], "k string, p string, v int, extra string")
    w.merge_upsert(second, target, ["k"], ["p"])
    got = sorted((r["k"], r["v"], r["extra"]) for r in spark.read.option("mergeSchema", "true").parquet(target).collect())
    assert got == [("a", 10, "x"), ("b", 2, None)]


def test_file_size_profile(spark):
    target = work_dir(spark, "test_profile")
    w.write_repartitioned(spark.range(100), target, 4)
    row = w.file_size_profile(spark, target).collect()[0]
    sizes = [os.path.getsize(os.path.join(_local(target), f)) for f in os.listdir(_local(target))
             if f.endswith(".parquet")]
    assert row["file_count"] == 4 and abs(row["avg_file_bytes"] - sum(sizes) / 4) < 1e-9


def test_fetch_pages_stops_after_first_empty_wave(spark):
    # Made-up API: pages 1-5 hold a record, page 6 is empty, page 7 is a stray page.
    bodies = {n: json.dumps([{"n": n}]) for n in range(1, 6)} | {6: "[]", 7: json.dumps([{"n": 7}])}
    got = fetch_pages(spark, lambda n: bodies.get(n), wave=4)
    assert sorted(r["page"] for r in got.collect()) == [1, 2, 3, 4, 5]


@settings(max_examples=40, deadline=None)
@given(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)),
       st.integers(min_value=-200_000, max_value=200_000))
def test_minute_boundaries_and_hours_match_python(spark, start, delta):
    start = start.replace(microsecond=0)
    end = start + dt.timedelta(seconds=delta)
    row = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz").select(
        fc.minute_boundaries("a", "b").alias("m"), fc.duration_hours("a", "b").alias("h")).collect()[0]
    def floor_minutes(t: dt.datetime) -> int:
        return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(minutes=1)

    assert row["m"] == floor_minutes(end) - floor_minutes(start)
    from decimal import ROUND_HALF_UP, Decimal
    expected = float((Decimal(delta) / Decimal(3600)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert row["h"] == expected


def test_epoch_millis_round_trip(spark):
    df = spark.createDataFrame([(1730429702000,)], "ms bigint")
    row = df.select(fc.epoch_millis_to_instant("ms").alias("t")).select(
        F.date_format(F.convert_timezone(None, F.lit("UTC"), "t"), "yyyy-MM-dd HH:mm:ss").alias("s")).collect()[0]
    assert row["s"] == "2024-11-01 02:55:02"
    ntz = spark.createDataFrame([(dt.datetime(2024, 11, 1, 2, 55, 2),)], "t timestamp_ntz")
    assert ntz.select(fc.wall_clock_to_epoch_millis("t")).collect()[0][0] == 1730429702000


def test_event_time_from_wall_clock(spark):
    from tripflow.streaming.windows import with_event_time
    df = spark.createDataFrame([(dt.datetime(2024, 1, 30, 23, 59, 59),)], "ts timestamp_ntz")
    out = with_event_time(df, "ts")
    assert dict(out.dtypes)["ts"] == "timestamp"
    got = out.select(F.unix_seconds("ts")).collect()[0][0]
    assert got == int(dt.datetime(2024, 1, 30, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp())


def test_kafka_options_from_broker_time():
    from tripflow.sources.topics import kafka_options
    opts = kafka_options("broker:9092", "rides", dt.datetime(2025, 10, 20))
    assert opts["startingTimestamp"] == "1760918400000" and opts["subscribe"] == "rides"
    assert kafka_options("b:1", "t")["startingOffsets"] == "earliest"


def test_exact_sum_matches_decimal_sum(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-2.333"),), (None,), (Decimal("99999999.999"),)],
                               "v decimal(18,3)")
    row = df.agg(fc.exact_sum("v").alias("a"), F.sum("v").alias("b")).collect()[0]
    assert row["a"] == row["b"] == Decimal("99999998.671")
    assert df.filter("v is null").agg(fc.exact_sum("v")).collect()[0][0] is None


def test_footer_count_restores_settings(spark):
    target = work_dir(spark, "test_footer_count")
    spark.range(1234).write.parquet(target)
    before = spark.conf.get("spark.sql.sources.useV1SourceList", None)
    assert src.footer_count(spark, target) == 1234
    assert spark.conf.get("spark.sql.sources.useV1SourceList", None) == before


def test_upsert_replaces_null_keys(spark):
    target = work_dir(spark, "test_upsert_null")
    first = spark.createDataFrame([(None, "p1", 1), ("a", "p1", 2)], "k string, p string, v int")
    w.merge_upsert(first, target, ["k"], ["p"])
    w.merge_upsert(spark.createDataFrame([(None, "p1", 9)], "k string, p string, v int"), target, ["k"], ["p"])
    assert sorted((r["k"] or "", r["v"]) for r in spark.read.parquet(target).collect()) == [("", 9), ("a", 2)]
