"""Physical-plan properties: pruning, pushed filters, broadcast lookups, pre-shuffle reduction."""

from __future__ import annotations

import re

from tripflow.jobs import feeds, trips, warehouse


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def _scan_columns(plan: str) -> list[list[str]]:
    return [[c.split("#")[0] for c in cols.split(",")]
            for cols in re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)]


def test_count_reads_two_columns_with_pushed_filters(spark, sf001):
    plan = _plan(trips.short_trip_count(spark, sf001))
    assert _scan_columns(plan) == [["lpep_pickup_datetime", "trip_distance"]]
    assert "LessThanOrEqual(trip_distance,1.0)" in plan
    assert "partial_count" in plan


def test_file_filter_reaches_the_scan(spark, sf001):
    plan = _plan(trips.zero_fare_count(spark, sf001))
    assert "PushedFilters: [In(source_file" in plan


def test_mart_chain_shuffles_twice_and_broadcasts_lookups(spark, sf001):
    plan = _plan(warehouse.mart(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 3
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "partial_sum" in plan


def test_green_only_report_never_scans_yellow(spark, sf001):
    plan = _plan(warehouse.trips_in_month(spark, sf001))
    assert "yellow_trips" not in plan and "green_trips" in plan


def test_retrieval_emits_no_pairs(spark, sf001):
    plan = _plan(feeds.context_retrieval(spark, sf001))
    for pairwise in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert pairwise not in plan
    assert "FlatMapCoGroupsInPandas" in plan
