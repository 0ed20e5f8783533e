"""Warehouse models against their DuckDB statements, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripflow.functions.columns import minute_boundaries
from tripflow.jobs import warehouse as job
from tripflow.plans import warehouse as wh

CASES = [
    (job.stage_green_trips, job.STAGED_GREEN_SQL),
    (job.stage_yellow_trips, job.STAGED_YELLOW_SQL),
    (job.stage_fhv_trips, job.STAGED_FHV_SQL),
    (job.fhv_staged_count, job.FHV_STAGED_COUNT_SQL),
    (job.fhv_monthly_trips, job.FHV_MONTHLY_TRIPS_SQL),
    (job.trips_unioned_table, job.UNIONED_SQL),
    (job.trips_enriched_table, job.ENRICHED_SQL),
    (job.zone_dimension, job.ZONE_DIMENSION_SQL),
    (job.trip_fact_build, job.FACT_SQL),
    (job.vendor_dimension, job.VENDOR_DIMENSION_SQL),
    (job.monthly_zone_revenue, job.MONTHLY_ZONE_REVENUE_SQL),
    (job.best_zone_in_year, job.BEST_ZONE_IN_YEAR_SQL),
    (job.trips_in_month, job.TRIPS_IN_MONTH_SQL),
    (job.warehouse_tests, job.WAREHOUSE_DATA_TESTS_SQL),
    (job.source_freshness, job.SOURCE_FRESHNESS_CHECK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES[:9] + CASES[-2:], ids=[c[0].__name__ for c in CASES[:9] + CASES[-2:]])
def test_matches_sql_statement_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), odd, sql)


def test_minute_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 10, 0, 59), dt.datetime(2020, 1, 1, 10, 1, 1)),
                                (dt.datetime(2020, 1, 1, 10, 5, 0), dt.datetime(2020, 1, 1, 10, 3, 30)),
                                (dt.datetime(2020, 1, 1, 10, 5, 0), None)],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minute_boundaries("a", "b")).collect()]
    assert got == [1, -2, None]


def test_dedup_keeps_earliest_dropoff_nulls_last(spark):
    rows = [(1, dt.datetime(2020, 1, 1, 10), 5, None, "Green"),
            (1, dt.datetime(2020, 1, 1, 10), 5, dt.datetime(2020, 1, 1, 10, 20), "Green"),
            (1, dt.datetime(2020, 1, 1, 10), 5, dt.datetime(2020, 1, 1, 10, 10), "Green")]
    df = spark.createDataFrame(rows, "vendor_id int, pickup_datetime timestamp_ntz, pickup_location_id int, "
                                     "dropoff_datetime timestamp_ntz, service_type string")
    for c in wh.UNIONED:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("int" if c.endswith("_id") or c in
                                                   ("passenger_count", "trip_type", "payment_type")
                                                   else "decimal(18,3)" if c not in ("store_and_fwd_flag",)
                                                   else "string"))
    lookup = spark.createDataFrame([(1, "Card")], "payment_type int, description string")
    out = wh.trips_enriched(df.select(*wh.UNIONED), lookup).collect()
    assert len(out) == 1
    assert out[0]["dropoff_datetime"] == dt.datetime(2020, 1, 1, 10, 10)
    assert out[0]["payment_type"] == 0 and out[0]["payment_type_description"] == "Unknown"


def test_fact_contract_all_ok(spark, sf0001):
    rows = job.fact_schema_contract(spark, sf0001).collect()
    assert len(rows) == 27 and all(r["ok"] for r in rows)


def test_contract_rejects_wrong_type(spark):
    from tripflow.operators.quality import CheckFailed, ColumnContract, contract_report, enforce_contract
    df = spark.createDataFrame([(1, "x")], "trip_id int, extra string")
    rep = {r["column_name"]: r for r in contract_report(df, [ColumnContract("TRIP_ID", "string")]).collect()}
    assert rep["TRIP_ID"]["ok"] is False and rep["extra"]["declared_type"] is None
    with pytest.raises(CheckFailed):
        enforce_contract(df, [ColumnContract("trip_id", "string")])
