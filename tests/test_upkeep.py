"""The fact kept whole: late trips, reconciliation, new columns, travel times, CSV loads and monthly report runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripflow.functions.columns import to_decimal, wall_clock
from tripflow.jobs import interval, upkeep as job, warehouse
from tripflow.operators.quality import CheckFailed
from tripflow.plans import loads as ld
from tripflow.plans import upkeep as up
from tripflow.plans import warehouse as wh
from tripflow.session import work_dir
from tripflow.sinks.writers import merge_upsert, write_partitioned
from tripflow.sources.files import load_table

CASES = [
    (job.late_trip_recovery, job.LATE_TRIP_RECOVERY_SQL),
    (job.warehouse_reconciliation, job.WAREHOUSE_RECONCILIATION_SQL),
    (job.zone_pair_travel_times, job.ZONE_PAIR_TRAVEL_TIMES_SQL),
    (job.peak_trips_under_way, job.PEAK_TRIPS_UNDER_WAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(fn(spark, root), root, sql)


def test_restatements_equal_facts_built_anew(spark, sf0001):
    """The fact of each of six file months, built by itself, against the changes worked out at once."""
    files = [dt.date(2019, m, 1) for m in range(1, 7)]
    staged = job._with_file_month(spark, sf0001).filter(F.col("file_month") <= files[-1])
    # Made-up corrections: every third trip comes again in a later file, with an earlier dropoff and another amount.
    again = staged.filter(F.pmod(F.xxhash64("pickup_datetime"), F.lit(3)) == 0).withColumns({
        "file_month": F.add_months("file_month", 2), "total_amount": (F.col("total_amount") + 1).cast(staged.schema["total_amount"].dataType),
        "dropoff_datetime": F.col("pickup_datetime")}).filter(F.col("file_month") <= files[-1])
    staged = staged.unionByName(again).cache()
    want, last = set(), {}
    for file in files:
        fact = wh.trips_enriched(staged.filter(F.col("file_month") <= file).drop("file_month"), load_table(spark, sf0001, "payment_type_lookup"))
        figures = {(r.service_type, r.month.date() if isinstance(r.month, dt.datetime) else r.month): (r.n, r.revenue) for r in fact.groupBy(
            "service_type", F.to_date(F.trunc("pickup_datetime", "month")).alias("month")).agg(
            F.count("*").alias("n"), F.sum("total_amount").alias("revenue")).collect()}
        for key, (n, revenue) in figures.items():
            before = last.get(key, (0, 0))
            if key[1] < file and before != (n, revenue):
                want.add((file, *key, before[0], n, before[1], revenue))
        last = figures
    found = up.restatements(staged).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 5


def test_recovered_fact_is_the_full_one(spark, sf0001):
    target = work_dir(spark, "test_recovered")
    job.monthly_runs(spark, sf0001, target)
    late = job.recover_late_trips(spark, sf0001, target)
    ids, full = warehouse.read_fact(spark, target).select("trip_id"), warehouse.fact(spark, sf0001).select("trip_id")
    assert late.count() > 0 and late.filter("pickup_datetime > high_water").isEmpty()
    assert ids.exceptAll(full).isEmpty() and full.exceptAll(ids).isEmpty()
    assert job.recover_late_trips(spark, sf0001, target).isEmpty()


def test_recovery_leaves_stored_trips_where_they_are(spark, sf0001):
    target = work_dir(spark, "test_appended")
    job.monthly_runs(spark, sf0001, target)
    before = set(warehouse.read_fact(spark, target).inputFiles())
    job.recover_late_trips(spark, sf0001, target)
    assert before < set(warehouse.read_fact(spark, target).inputFiles())


def test_monthly_runs_equal_one_run_after_the_other(spark, sf0001):
    """Three monthly files loaded by the incremental update itself, each with the files before it."""
    months, target = ["2019-01", "2019-02", "2019-03"], work_dir(spark, "test_runs")
    root = work_dir(spark, "test_runs_raw")
    for table in ("payment_type_lookup", "taxi_zones"):
        load_table(spark, sf0001, table).write.parquet(f"{root}/{table}.parquet")
    for n in range(1, 4):
        for table in ("green_trips", "yellow_trips"):
            load_table(spark, sf0001, table).filter(F.substring_index(F.substring_index("source_file", "_", -1), ".", 1).isin(months[:n])) \
                .write.mode("overwrite").parquet(f"{root}/{table}.parquet")
        stored = warehouse.update_fact(spark, root, target)
    at_once = work_dir(spark, "test_runs_at_once")
    job.monthly_runs(spark, root, at_once)
    other = warehouse.read_fact(spark, at_once)
    assert stored.exceptAll(other).isEmpty() and other.exceptAll(stored).isEmpty()


def test_lost_and_doubled_trips_fail_the_run(spark, sf0001):
    fact = warehouse.fact(spark, sf0001)
    one = fact.filter("service_type = 'Green'").orderBy("trip_id").limit(1)
    with pytest.raises(CheckFailed, match="not balanced"):
        job.reconcile_fact(spark, sf0001, fact.unionByName(one))
    wrong = up.reconcile(load_table(spark, sf0001, "green_trips"), load_table(spark, sf0001, "yellow_trips"),
                         fact.join(one.select("trip_id"), "trip_id", "left_anti")).filter("not balanced").collect()
    assert [(r.missing_trips, r.extra_rows) for r in wrong] == [(1, 0)]


def test_quantiles_of_a_busy_pair(spark):
    minutes = [i % 7 for i in range(5000)] + [90]
    rows = spark.createDataFrame([("a", "b", m) for m in minutes] + [("a", "c", 4), ("b", "a", -1), (None, "a", 3), ("b", "a", None)],
                                 "pickup_zone string, dropoff_zone string, trip_duration_minutes long")
    found = {(r.pickup_zone, r.dropoff_zone): (r.trips, r.median_minutes, r.p90_minutes) for r in up.zone_pair_travel_times(rows).collect()}

    def quantile(q):
        place = q * (len(minutes) - 1)
        low, high = sorted(minutes)[int(place)], sorted(minutes)[min(int(place) + 1, len(minutes) - 1)]
        return low + (high - low) * (place - int(place))
    assert found == {("a", "b"): (5001, pytest.approx(quantile(0.5)), pytest.approx(quantile(0.9))), ("a", "c"): (1, 4, 4)}


def test_fact_gains_a_column_once(spark, sf0001):
    target = work_dir(spark, "test_new_column")
    prior = warehouse.fact(spark, sf0001).filter(F.col("pickup_datetime") < wall_clock("2020-01-01"))
    write_partitioned(wh.with_pickup_month(prior), target, "pickup_month")
    added = {"congestion_surcharge": to_decimal("congestion_surcharge")}
    first = warehouse.update_fact(spark, sf0001, target, added)
    rows, full = first.collect(), warehouse.fact(spark, sf0001)
    assert first.drop("congestion_surcharge").exceptAll(full).isEmpty() and len(rows) == full.count()
    early = [r for r in rows if r.pickup_datetime < dt.datetime(2020, 1, 1)]
    assert all(r.congestion_surcharge is None for r in early) and any(r.congestion_surcharge is not None for r in rows)
    assert sorted(warehouse.update_fact(spark, sf0001, target, added).collect(), key=str) == sorted(rows, key=str)


def test_upsert_reads_only_touched_partitions(spark, tmp_path):
    target = str(tmp_path / "t")
    merge_upsert(spark.createDataFrame([(i, f"day{i % 4}", 0) for i in range(40)], "id int, day string, v int"), target, ["id"], ["day"])
    for place in (tmp_path / "t" / "day=day3").glob("*.parquet"):
        # Made up: the values are destroyed, the schema at the end of the file is not, so reading any row would fail.
        place.write_bytes(b"PAR1" + b"\xff" * 30 + place.read_bytes()[34:])
        (place.parent / f".{place.name}.crc").unlink()
    merge_upsert(spark.createDataFrame([(1, "day1", 7), (99, "day9", 7)], "id int, day string, v int"), target, ["id"], ["day"])
    assert sorted(r.id for r in spark.read.parquet(target).filter("day != 'day3' and v = 7").collect()) == [1, 99]
    with pytest.raises(Exception, match="(?i)parquet|read"):
        spark.read.parquet(target).filter("day = 'day3'").collect()


def test_csv_files_load_once(spark, tmp_path):
    names = [f.name for f in ld.GREEN_WAREHOUSE_SCHEMA]

    def line(vendor, pickup, fare):
        values = dict.fromkeys(names, "") | {"VendorID": vendor, "lpep_pickup_datetime": pickup, "fare_amount": fare, "PULocationID": "7"}
        return ",".join([*values.values(), "extra field"])

    files = {"green_tripdata_2019-01.csv": [line("1", "2019-01-05 10:00:00", "2.5"), line("1", "2019-01-05 10:00:00", "3"), line("", "", "")],
             "green_tripdata_2019-02.csv": [line("1", "2019-01-05 10:00:00", "9"), line("2", "2019-02-01 00:00:00", "1e2"), line("", "", "")]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join([",".join([*names, "more"]), *lines]) + "\n")
    for _ in range(2):
        ld.load_csv_files(spark, [str(tmp_path / name) for name in files], str(tmp_path / "table"))
        rows = spark.read.parquet(str(tmp_path / "table")).collect()
        assert sorted((r.filename[-6:-4], r.VendorID, r.fare_amount and float(r.fare_amount)) for r in rows if r.VendorID) == [
            ("01", "1", 2.5), ("01", "1", 3.0), ("02", "2", 100.0)]
        assert len(rows) == 4 and all(len(r.unique_row_id) == 16 for r in rows)
    (tmp_path / "green_tripdata_2019-03.csv").write_text("\n".join([",".join([*names, "more"]), line("1", "no time", "1")]) + "\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        ld.load_csv_files(spark, [str(tmp_path / "green_tripdata_2019-03.csv")], str(tmp_path / "table"))


def test_monthly_report_runs(spark, sf001):
    base = work_dir(spark, "test_month_runs")
    for month in ("2019-01", "2019-02"):
        report = interval.month_run(spark, sf001, month, base)
    assert_same_rows(report, sf001, f"SELECT * FROM ({interval.DAILY_REPORT_BACKFILL_SQL}) WHERE trip_date < DATE '2019-03-01'")
    before = {tuple(r)[:4] for r in report.collect()}
    assert {tuple(r)[:4] for r in interval.month_run(spark, sf001, "2019-02", base).collect()} == before


def test_failing_checks_fail_the_runs(spark, sf0001):
    extracts, payments = load_table(spark, sf0001, "trip_extracts"), load_table(spark, sf0001, "payment_lookup")
    with pytest.raises(CheckFailed, match="trip_distance"):  # made-up negative distances
        interval.staging_run(extracts.withColumn("trip_distance", F.lit(-1.0)), payments, work_dir(spark, "test_bad_staging"), *interval.STAGE_RANGE)
    with pytest.raises(CheckFailed, match="relationships"):  # one trip of the table has an unknown zone
        warehouse.warehouse_tests(spark, sf0001, raise_on_failure=True)
    with pytest.raises(CheckFailed, match="fhv"):
        warehouse.source_freshness(spark, sf0001, raise_on_failure=True)
