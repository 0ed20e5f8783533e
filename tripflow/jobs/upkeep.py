"""Runs that keep the trip fact whole, over a folder of raw tables.

Each job takes ``(spark, root)``; tables it writes go to fresh folders under the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.jobs import warehouse as job
from tripflow.operators.quality import CheckFailed
from tripflow.plans import upkeep as up
from tripflow.plans import warehouse as wh
from tripflow.session import work_dir
from tripflow.sinks.writers import materialize, write_partitioned
from tripflow.sources.files import load_table

MISSING = ["trip_id", "service_type", "vendor_id", "pickup_datetime", "pickup_location_id", "total_amount", "arrival_month", "high_water"]


def _with_file_month(spark: SparkSession, root: str) -> DataFrame:
    return job.unioned(spark, root, {up.FILE_MONTH: up.file_month()})


def monthly_runs(spark: SparkSession, root: str, target: str) -> None:
    """Write the fact that one incremental run for each monthly file, in order, leaves behind."""
    rows = up.loaded_in_time(_with_file_month(spark, root))
    fact = wh.fact_trips(wh.trips_enriched(rows, load_table(spark, root, "payment_type_lookup")), job.zones(spark, root))
    write_partitioned(wh.with_pickup_month(fact), target, "pickup_month")


def recover_late_trips(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Add to the fact at ``target`` the trips it lacks; return them with the month they came in and the high water that hid them.

    Only trip keys are compared with the stored fact. The few trips that it lacks are then built and appended; no stored trip is moved.
    """
    trips, stored = _with_file_month(spark, root), job.read_fact(spark, target).select(*wh.TRIP_KEY)
    lacking = materialize(up.without_trips(up.arrivals(trips), stored), work_dir(spark, "lacking_trips"))
    rows = up.with_trips(trips.drop(up.FILE_MONTH), lacking)
    late = materialize(wh.fact_trips(wh.trips_enriched(rows, load_table(spark, root, "payment_type_lookup")), job.zones(spark, root)),
                       work_dir(spark, "late_trips"))
    report = late.alias("t").join(lacking.alias("a"), up.same_trip("t", "a")).select(
        *[f"t.{c}" for c in MISSING[:6]], "arrival_month", "high_water")
    write_partitioned(wh.with_pickup_month(late), target, "pickup_month", mode="append")
    return report


def late_trip_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Trips that monthly runs over 2019 and 2020 skip because their file is late; afterwards the fact holds them."""
    target = work_dir(spark, "fct_trips_monthly")
    monthly_runs(spark, root, target)
    return recover_late_trips(spark, root, target)


def reconcile_fact(spark: SparkSession, root: str, fact: DataFrame) -> DataFrame:
    """The account of every raw trip row; it is stored whole before a month that is not balanced fails the run."""
    report = materialize(up.reconcile(load_table(spark, root, "green_trips"), load_table(spark, root, "yellow_trips"), fact),
                         work_dir(spark, "reconciliation"))
    wrong = report.filter(~F.col("balanced"))
    if months := wrong.count():
        raise CheckFailed(f"{months} months are not balanced, among them {[r.asDict() for r in wrong.limit(5).collect()]}; "
                          f"the report is at {report.inputFiles()[0].rsplit('/', 1)[0]}")
    return report


def warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every raw green and yellow row accounted for in a newly built fact."""
    return reconcile_fact(spark, root, job.build_fact(spark, root, work_dir(spark, "fct_trips")))


def zone_pair_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical and slow travel times between every pair of zones."""
    return up.zone_pair_travel_times(job.fact(spark, root))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How the monthly files of 2019 and 2020 change months already reported, as they arrive."""
    return up.restatements(_with_file_month(spark, root).filter(F.col(up.FILE_MONTH).between("2019-01-01", "2020-12-01")))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """How many taxis of each service were occupied at once at the busiest moment of each day."""
    return up.peak_trips_under_way(materialize(up.occupancy_changes(job.fact(spark, root)), work_dir(spark, "occupancy")))


# ---------------------------------------------------------------- the same questions as SQL (DuckDB)

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (SELECT service_type, pickup_datetime AS p, dropoff_datetime AS d FROM ({job.FACT_SQL}) WHERE dropoff_datetime > pickup_datetime),
days AS (SELECT service_type, CAST(p AS DATE) AS trip_date, COUNT(*) AS trips FROM t GROUP BY 1, 2),
moments AS (SELECT service_type, p AS moment FROM t UNION SELECT service_type, CAST(trip_date AS TIMESTAMP) FROM days),
busy AS (SELECT m.service_type, m.moment, COUNT(*) AS n FROM moments m JOIN t
         ON t.service_type = m.service_type AND t.p <= m.moment AND t.d > m.moment GROUP BY 1, 2)
SELECT days.service_type, trip_date, trips, MAX(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at
FROM days JOIN busy ON days.service_type = busy.service_type AND trip_date = CAST(moment AS DATE) GROUP BY 1, 2, 3
"""

ZONE_PAIR_TRAVEL_TIMES_SQL = f"""
SELECT pickup_zone, dropoff_zone, COUNT(*) AS trips, quantile_cont(CAST(trip_duration_minutes AS DOUBLE), 0.5) AS median_minutes,
       quantile_cont(CAST(trip_duration_minutes AS DOUBLE), 0.9) AS p90_minutes
FROM ({job.FACT_SQL})
WHERE trip_duration_minutes >= 0 AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY 1, 2
"""

_RAW_SQL = """
SELECT 'Green' AS service_type, VendorID AS vendor_id, lpep_pickup_datetime AS pickup_datetime, PULocationID AS pickup_location_id,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount, source_file FROM green_trips
UNION ALL SELECT 'Yellow', VendorID, tpep_pickup_datetime, PULocationID, CAST(total_amount AS DECIMAL(18,3)), source_file FROM yellow_trips
"""

WAREHOUSE_RECONCILIATION_SQL = f"""
WITH raw AS ({_RAW_SQL}),
r AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, COUNT(*) AS raw_rows,
             COUNT(*) FILTER (WHERE vendor_id IS NULL) AS no_vendor_rows, SUM(total_amount) AS raw_amount FROM raw GROUP BY 1, 2),
t AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, COUNT(*) AS trips
      FROM (SELECT DISTINCT service_type, vendor_id, pickup_datetime, pickup_location_id FROM raw WHERE vendor_id IS NOT NULL) GROUP BY 1, 2),
f AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, COUNT(*) AS fact_rows,
             SUM(total_amount) AS fact_amount FROM ({job.FACT_SQL}) GROUP BY 1, 2)
SELECT service_type, pickup_month, raw_rows, no_vendor_rows, raw_rows - no_vendor_rows - coalesce(trips, 0) AS duplicate_rows,
       coalesce(fact_rows, 0) AS fact_rows, coalesce(trips, 0) - coalesce(fact_rows, 0) AS missing_trips, 0 AS extra_rows,
       CAST(coalesce(raw_amount, 0) AS DECIMAL(38,3)) AS raw_amount, CAST(coalesce(fact_amount, 0) AS DECIMAL(38,3)) AS fact_amount,
       coalesce(trips, 0) = coalesce(fact_rows, 0) AS balanced
FROM r LEFT JOIN t USING (service_type, pickup_month) LEFT JOIN f USING (service_type, pickup_month)
"""

LATE_TRIP_RECOVERY_SQL = f"""
WITH raw AS (SELECT *, strptime(regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}') || '-01', '%Y-%m-%d')::DATE AS m
             FROM ({_RAW_SQL}) WHERE vendor_id IS NOT NULL),
a AS (SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, MIN(m) AS arrival_month FROM raw GROUP BY 1, 2, 3, 4),
h AS (SELECT arrival_month, (SELECT MAX(pickup_datetime) FROM raw WHERE m < arrival_month) AS high_water
      FROM (SELECT DISTINCT m AS arrival_month FROM raw))
SELECT f.trip_id, f.service_type, f.vendor_id, f.pickup_datetime, f.pickup_location_id, f.total_amount, a.arrival_month, h.high_water
FROM a JOIN h USING (arrival_month) JOIN ({job.FACT_SQL}) f ON f.service_type = a.service_type AND f.vendor_id = a.vendor_id
  AND f.pickup_datetime = a.pickup_datetime AND f.pickup_location_id IS NOT DISTINCT FROM a.pickup_location_id
WHERE a.pickup_datetime <= h.high_water
"""
