"""The interval job: landing, staging, report, checks and interval replacement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tripflow.jobs import interval as job
from tripflow.plans import interval as iv
from tripflow.session import work_dir
from tripflow.sinks.writers import replace_interval

CASES = [
    (job.interval_staging, job.INTERVAL_STAGING_SQL),
    (job.daily_payment_report, job.DAILY_PAYMENT_REPORT_SQL),
    (job.interval_quality_checks, job.INTERVAL_QUALITY_CHECKS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def test_ingestion_reads_both_end_months(spark, sf001):
    out = job.interval_ingestion(spark, sf001)
    _, rows = duckdb_rows(sf001, """
        SELECT (SELECT COUNT(*) FROM yellow_trips WHERE source_file IN
                  ('yellow_tripdata_2019-03.csv', 'yellow_tripdata_2019-04.csv'))
             + (SELECT COUNT(*) FROM green_trips WHERE source_file IN
                  ('green_tripdata_2019-03.csv', 'green_tripdata_2019-04.csv'))""")
    assert out.count() == rows[0][0]
    assert out.columns == iv.LANDING_COLUMNS
    assert out.select("extracted_at").distinct().count() == 1
    dtypes = dict(out.dtypes)
    assert dtypes["payment_type"] == "double" and dtypes["extracted_at"] == "timestamp_ntz"
    bad = out.filter(F.col("pickup_datetime").isNull() |
                     ((F.col("taxi_type") == "yellow") & (F.col("pickup_datetime") != F.col("tpep_pickup_datetime"))))
    assert bad.count() == 0


def test_ingestion_appends_runs(spark, odd):
    target = work_dir(spark, "test_landing_runs")
    once = job.landing_run(spark, odd, target, *job.INGEST_RANGE).count()
    twice = job.landing_run(spark, odd, target, *job.INGEST_RANGE).count()
    assert twice == 2 * once


def test_replace_interval_keeps_outside_rows_and_empties_days(spark):
    def rows(*specs):
        return spark.createDataFrame(
            [(dt.datetime(2020, 1, d, h), v, dt.date(2020, 1, d)) for d, h, v in specs],
            "t timestamp_ntz, v int, day date")
    target = work_dir(spark, "test_replace_interval")
    replace_interval(rows((1, 5, 1), (2, 5, 2), (3, 5, 3)), target, "t", "2020-01-01", "2020-01-04", "day")
    replace_interval(rows((2, 6, 20)), target, "t", "2020-01-02", "2020-01-04", "day")
    got = sorted((r["v"], str(r["day"])) for r in spark.read.parquet(target).collect())
    assert got == [(1, "2020-01-01"), (20, "2020-01-02")]


def test_delete_insert_replaces_whole_dates(spark):
    from tripflow.sinks.writers import delete_insert
    target = work_dir(spark, "test_delete_insert")
    first = spark.createDataFrame([(dt.date(2020, 3, 1), "a", 1), (dt.date(2020, 3, 1), "b", 2),
                                   (dt.date(2020, 3, 2), "a", 3)], "trip_date date, k string, n int")
    delete_insert(first, target, "trip_date")
    batch = spark.createDataFrame([(dt.date(2020, 3, 1), "c", 9)], "trip_date date, k string, n int")
    delete_insert(batch, target, "trip_date")
    got = sorted((str(r["trip_date"]), r["k"], r["n"]) for r in spark.read.parquet(target).collect())
    assert got == [("2020-03-01", "c", 9), ("2020-03-02", "a", 3)]
