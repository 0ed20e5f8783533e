"""Hot keys: one key holding a third of the rows must still give whole, correct results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.operators import quality as q
from tripflow.operators.relational import first_per_key
from tripflow.plans import loads as ld
from tripflow.session import work_dir
from tripflow.streaming import windows as win

ROWS = 30_000


def _trips(spark):
    """Made-up trips: every third row repeats one hot key; the rest are distinct."""
    base = spark.range(ROWS).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 97).alias("v"))
    return base


def test_first_per_key_with_hot_key(spark):
    df = _trips(spark)
    out = first_per_key(df, ["k"], [F.col("v").asc()])
    assert out.count() == ROWS - ROWS // 3 + 1
    hot = out.filter(F.col("k") == 0).collect()
    assert len(hot) == 1 and hot[0]["v"] == 0


def test_unique_check_counts_hot_key_once(spark):
    df = _trips(spark)
    row = q.run_checks("m", df, [q.unique("k")]).collect()[0]
    assert row["failures"] == 1


def test_backfill_keeps_hot_hash_in_its_first_file(spark):
    # Made-up yellow rows: a third are one identical trip repeated across three monthly files.
    hot = (1, dt.datetime(2019, 1, 5, 8), dt.datetime(2019, 1, 5, 8, 10), 1.0, 2.0, 1.0, "N", 161, 162, 1,
           9.5, 0.5, 0.5, 1.0, 0.0, 0.3, 11.8, 2.5)
    rows = []
    for i in range(3000):
        month = 1 + i % 3
        name = f"yellow_tripdata_2019-{month:02d}.csv"
        if i % 3 == 0:
            rows.append((*hot, name if i % 2 == 0 else "yellow_tripdata_2019-02.csv"))
        else:
            rows.append((1, dt.datetime(2019, month, 1 + i % 28, 9), None, 1.0, float(i), 1.0, "N", 1, 2, 1,
                         float(i), 0.5, 0.5, 1.0, 0.0, 0.3, float(i) + 2.3, 2.5, name))
    df = spark.createDataFrame(rows, ld.file_schema("yellow"))
    target = work_dir(spark, "test_skew_backfill")
    ld.backfill(df, "yellow", "2019-01", "2019-03", target)
    out = spark.read.parquet(target)
    hot_rows = out.filter(F.col("PULocationID") == 161)
    first_file = min(r[-1] for r in rows if r[7] == 161)
    assert {r["filename"] for r in hot_rows.collect()} == {first_file}
    assert hot_rows.count() == sum(1 for r in rows if r[7] == 161 and r[-1] == first_file)
    assert out.filter(F.col("PULocationID") == 1).count() == sum(1 for r in rows if r[7] == 1)


def test_sessions_of_a_busy_zone(spark):
    # Made-up pickups: zone 7 has an event every minute for ten hours (one session);
    # zone 8 has events twenty minutes apart (one session each).
    start = dt.datetime(2024, 1, 1)
    rows = [(7, start + dt.timedelta(minutes=m)) for m in range(600)]
    rows += [(8, start + dt.timedelta(minutes=20 * m)) for m in range(30)]
    events = spark.createDataFrame(rows, "pu_location_id int, event_time timestamp_ntz") \
        .withColumn("event_time", F.col("event_time").cast("timestamp"))
    got = [(r["pulocationid"], r["num_trips"]) for r in win.session_counts(events).collect()]
    assert [n for z, n in got if z == 7] == [600]
    assert sorted(n for z, n in got if z == 8) == [1] * 30
