"""Analytical answers and loads over the raw trip tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tripflow.jobs import trips as job
from tripflow.plans import loads as ld
from tripflow.session import work_dir

CASES = [
    (job.short_trip_count, job.SHORT_TRIP_COUNT_SQL),
    (job.longest_trip_day, job.LONGEST_TRIP_DAY_SQL),
    (job.top_zone_on_day, job.TOP_ZONE_ON_DAY_SQL),
    (job.top_tip_dropoff_zone, job.TOP_TIP_DROPOFF_ZONE_SQL),
    (job.distinct_pickup_locations, job.DISTINCT_PICKUP_LOCATIONS_SQL),
    (job.zero_fare_count, job.ZERO_FARE_COUNT_SQL),
    (job.trips_on_day, job.TRIPS_ON_DAY_SQL),
    (job.longest_trip_hours, job.LONGEST_TRIP_HOURS_SQL),
    (job.rarest_pickup_zones, job.RAREST_PICKUP_ZONES_SQL),
    (job.trip_row_count, job.TRIP_ROW_COUNT_SQL),
    (job.vendors_in_dropoff_range, job.VENDORS_IN_DROPOFF_RANGE_SQL),
    (job.dropoff_day_partitioned_trips, job.DROPOFF_DAY_PARTITIONED_TRIPS_SQL),
    (job.payment_lookup_load, job.PAYMENT_LOOKUP_LOAD_SQL),
    (job.raw_trip_landing, job.RAW_TRIP_LANDING_SQL),
    (job.yellow_month_load, job.YELLOW_MONTH_LOAD_SQL),
    (job.green_month_load, job.GREEN_MONTH_LOAD_SQL),
    (job.monthly_backfill, job.MONTHLY_BACKFILL_SQL),
    (job.rows_by_file_prefix, job.ROWS_BY_FILE_PREFIX_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def test_month_load_is_idempotent_and_keeps_batch_repeats(spark, odd):
    out = job.yellow_month_load(spark, odd)
    _, rows = duckdb_rows(odd, f"SELECT COUNT(*) FROM yellow_trips WHERE source_file = "
                               f"'yellow_tripdata_{job.LOAD_MONTH}.csv'")
    assert out.count() == rows[0][0]
    assert out.columns == ld.loaded_columns("yellow")


def test_insert_only_merge_with_repeated_rows(spark):
    # Made-up trips: two identical rows in one file.
    row = (1, dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 10, 5), 1.0, 2.5, 1.0, "N", 5, 7, 1,
           10.0, 0.5, 0.5, 1.0, 0.0, 0.3, 12.3, 2.5, "yellow_tripdata_2020-01.csv")
    cols = [f.name for f in ld.YELLOW_SCHEMA.fields] + ["source_file"]
    df = spark.createDataFrame([row, row], ld.file_schema("yellow"))
    assert df.columns == cols
    target = work_dir(spark, "test_insert_only")
    ld.load_month(df, "yellow", "2020-01", target)
    assert spark.read.parquet(target).count() == 2
    ld.load_month(df, "yellow", "2020-01", target)
    assert spark.read.parquet(target).count() == 2


def test_row_hash_collides_without_separator(spark):
    from tripflow.functions.columns import row_hash
    df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    hashes = {r[0] for r in df.select(row_hash(["a", "b"])).collect()}
    assert len(hashes) == 1


def test_backfill_equals_ordered_month_loads(spark, odd):
    yellow = spark.read.parquet(f"{odd}/yellow_trips.parquet")
    one_job = job.backfill_table(spark, odd, work_dir(spark, "test_backfill"))
    ordered = work_dir(spark, "test_ordered")
    for month in ld.months_between(*job.BACKFILL_RANGE):
        ld.load_month(yellow, "yellow", month, ordered)
    stepwise = spark.read.parquet(ordered).select(*ld.loaded_columns("yellow"))
    a = one_job.groupBy("filename").count().collect()
    b = stepwise.groupBy("filename").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert one_job.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(one_job).count() == 0


def test_backfill_file_counts_match_sql_statement(spark, sf001):
    got = job.monthly_backfill(spark, sf001).groupBy("filename").agg(F.count(F.lit(1)).alias("row_count"))
    assert_same_rows(got, sf001, job.MONTHLY_BACKFILL_COUNT_SQL)


def test_landing_rerun_changes_nothing(spark, odd):
    base = work_dir(spark, "test_landing")
    first = sorted(map(tuple, job.land_and_report(spark, odd, base).collect()))
    second = sorted(map(tuple, job.land_and_report(spark, odd, base).collect()))
    assert first == second


def test_dropoff_range_prunes_partitions(spark, sf001):
    table = job.dropoff_partitioned_table(spark, sf001, work_dir(spark, "test_by_day"))
    from tripflow.plans.analytics import vendors_between
    plan = vendors_between(table, "tpep_dropoff_datetime", *job.DROPOFF_RANGE,
                           partition_col="dropoff_date")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan


def test_repartition_profile(spark, sf001):
    row = job.trips_repartition_profile(spark, sf001).collect()[0]
    _, rows = duckdb_rows(sf001, f"SELECT COUNT(*) FROM yellow_trips WHERE source_file = '{job.NOVEMBER_FILE}'")
    assert row["file_count"] == 4 and row["row_count"] == rows[0][0] and row["avg_file_mb"] > 0
