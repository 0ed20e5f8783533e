"""Interval job runs over a folder of raw tables: landing, staging, daily report and checks.

Each registered job takes ``(spark, root)``; tables it writes go to fresh
folders under the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import wall_clock
from tripflow.operators import quality as q
from tripflow.plans import interval as iv
from tripflow.session import work_dir
from tripflow.sinks.writers import delete_insert, materialize, replace_interval, write_append
from tripflow.sources.files import load_table, months_between

# Run parameters.
INGEST_RANGE = ("2019-03-05", "2019-04-20")
BACKFILL_RANGE = ("2019-01", "2019-12")
STAGE_RANGE = ("2020-02-01 00:00:00", "2020-04-01 00:00:00")


def landing_run(spark: SparkSession, root: str, target: str, start: str, end: str) -> DataFrame:
    """Append one ingestion run to the landing table at ``target``; return the table."""
    landed = iv.ingest({"yellow": load_table(spark, root, "yellow_trips"),
                        "green": load_table(spark, root, "green_trips")}, start, end)
    write_append(landed, target)
    return spark.read.parquet(target).select(*iv.LANDING_COLUMNS)


def interval_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and green files of March and April 2019 appended to an empty landing table."""
    return landing_run(spark, root, work_dir(spark, "landing_trips"), *INGEST_RANGE)


def staging_run(extracts: DataFrame, payments: DataFrame, target: str, start: str, end: str) -> DataFrame:
    """Stage ``[start, end)`` of the landed extracts into ``target``, replacing that interval; return the table.

    The interval's declared checks run over what is stored; a failing one fails the run.
    """
    spark = extracts.sparkSession
    staged = iv.stage(extracts, payments, start, end)
    replace_interval(staged.withColumn("pickup_date", F.col("pickup_datetime").cast("date")), target,
                     "pickup_datetime", start, end, partition_col="pickup_date",
                     staging_path=work_dir(spark, "staging_batch"))
    stored = spark.read.parquet(target)
    days = (F.col("pickup_date") >= wall_clock(start).cast("date")) & (F.col("pickup_date") <= wall_clock(end).cast("date"))
    q.raise_on_failures(q.with_status(iv.staging_checks(stored.filter(days))), "staging checks")
    return stored.select(*iv.STAGED)


def interval_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips of February and March 2020 (latest extraction, payment names)."""
    return staging_run(load_table(spark, root, "trip_extracts"), load_table(spark, root, "payment_lookup"),
                       work_dir(spark, "staging_trips"), *STAGE_RANGE)


def report_run(staged: DataFrame, target: str, start: str, end: str) -> DataFrame:
    """Replace the interval's dates in the daily report at ``target``; return the report. A failing check fails the run."""
    report = iv.daily_report(staged)
    replace_interval(report, target, "trip_date", start, end, partition_col="trip_date",
                     staging_path=work_dir(staged.sparkSession, "report_batch"))
    stored = staged.sparkSession.read.parquet(target).select(*iv.REPORT_KEY, "trip_count", "total_revenue",
                                                             "total_tips", "avg_trip_distance")
    q.raise_on_failures(q.with_status(q.run_checks("report", stored, [q.non_negative("trip_count")])), "report checks")
    return stored


def daily_payment_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily payment report of February and March 2020."""
    return report_run(interval_staging(spark, root), work_dir(spark, "trips_report"), *STAGE_RANGE)


def month_run(spark: SparkSession, root: str, month: str, base: str) -> DataFrame:
    """One month of the whole job: land its files and the next month's, restage it, replace its dates in the report.

    ``base`` holds the landing, staged and report tables. A file that an earlier
    run landed too counts once, since staging keeps one row a trip; so the run
    can be repeated. Returns the report.
    """
    start = f"{month}-01"
    end = months_between(start, (dt.date.fromisoformat(start) + dt.timedelta(days=31)).isoformat())[-1] + "-01"
    landed = landing_run(spark, root, f"{base}/landing", start, end)
    staged = staging_run(iv.landed_extracts(landed), load_table(spark, root, "payment_lookup"), f"{base}/staged", f"{start} 00:00:00", f"{end} 00:00:00")
    inside = (F.col("pickup_datetime") >= wall_clock(start)) & (F.col("pickup_datetime") < wall_clock(end))
    return report_run(staged.filter(inside), f"{base}/report", start, end)


def daily_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The daily payment report after a run for each month of 2019, in order, from empty tables."""
    base = work_dir(spark, "report_backfill")
    for month in months_between(*BACKFILL_RANGE):
        report = month_run(spark, root, month, base)
    return report


def interval_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The interval job's declared checks over the lookup, the stored staged trips and the stored report.

    Staging and the report are run (and stored) first, so each check reads
    the stored asset's few columns instead of recomputing the dedup. The whole
    report is stored before a failing check fails the run.
    """
    staged = interval_staging(spark, root)
    report = report_run(staged, work_dir(spark, "trips_report"), *STAGE_RANGE)
    checks = iv.quality_report(load_table(spark, root, "payment_lookup"), staged, report, *STAGE_RANGE)
    return q.raise_on_failures(materialize(checks, work_dir(spark, "interval_checks")), "interval checks")


def refresh_report_dates(batch: DataFrame, target: str) -> DataFrame:
    """Delete every report row whose date occurs in ``batch``, insert ``batch``; return the report."""
    delete_insert(batch, target, "trip_date")
    return batch.sparkSession.read.parquet(target).select(*iv.REPORT_KEY, "trip_count", "total_revenue",
                                                          "total_tips", "avg_trip_distance")


# ---------------------------------------------------------------- the same questions as SQL (DuckDB)

INTERVAL_STAGING_SQL = f"""
WITH w AS (
  SELECT * FROM trip_extracts
  WHERE pickup_datetime IS NOT NULL AND pickup_datetime >= TIMESTAMP '{STAGE_RANGE[0]}'
    AND pickup_datetime < TIMESTAMP '{STAGE_RANGE[1]}'),
r AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
    ORDER BY extracted_at DESC NULLS LAST, taxi_type ASC NULLS LAST, vendor_id ASC NULLS LAST,
             ratecode_id ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST,
             trip_distance ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
             tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
             total_amount ASC NULLS LAST, payment_type ASC NULLS LAST,
             congestion_surcharge ASC NULLS LAST) AS rn
  FROM w)
SELECT pickup_datetime, dropoff_datetime, taxi_type, vendor_id, ratecode_id, store_and_fwd_flag,
       pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id, passenger_count,
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, payment_type, p.payment_type_name, congestion_surcharge, extracted_at
FROM r LEFT JOIN payment_lookup p ON r.payment_type = p.payment_type_id
WHERE rn = 1
"""

DAILY_PAYMENT_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type,
       coalesce(payment_type_name, 'unknown') AS payment_type_name, COUNT(*) AS trip_count,
       SUM(total_amount) AS total_revenue, SUM(tip_amount) AS total_tips,
       AVG(trip_distance) AS avg_trip_distance
FROM ({INTERVAL_STAGING_SQL}) GROUP BY 1, 2, 3
"""

INTERVAL_QUALITY_CHECKS_SQL = f"""
WITH s AS ({INTERVAL_STAGING_SQL}), rep AS ({DAILY_PAYMENT_REPORT_SQL}), checks AS (
SELECT 'payment_lookup' AS asset, 'not_null' AS check_name, 'payment_type_id' AS column_name,
       COUNT(*) FILTER (WHERE payment_type_id IS NULL) AS failures FROM payment_lookup
UNION ALL SELECT 'payment_lookup', 'unique', 'payment_type_id',
       (SELECT COUNT(*) FROM (SELECT payment_type_id FROM payment_lookup WHERE payment_type_id IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'payment_lookup', 'not_null', 'payment_type_name',
       COUNT(*) FILTER (WHERE payment_type_name IS NULL) FROM payment_lookup
UNION ALL SELECT 'staging', 'not_null', 'pickup_datetime', COUNT(*) FILTER (WHERE pickup_datetime IS NULL) FROM s
UNION ALL SELECT 'staging', 'not_null', 'taxi_type', COUNT(*) FILTER (WHERE taxi_type IS NULL) FROM s
UNION ALL SELECT 'staging', 'non_negative', 'trip_distance', COUNT(*) FILTER (WHERE trip_distance < 0) FROM s
UNION ALL SELECT 'report', 'non_negative', 'trip_count', COUNT(*) FILTER (WHERE trip_count < 0) FROM rep
UNION ALL SELECT 'staging', 'all_trips_have_pickup_datetime', NULL, 0)
SELECT asset, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
"""

# A month's run sees the files up to the next month; the latest extraction of a trip is that of both files it read last.
DAILY_REPORT_BACKFILL_SQL = f"""
WITH landed AS (
  SELECT 'green' AS taxi_type, VendorID AS vendor_id, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         PULocationID AS pu, DOLocationID AS dz, RatecodeID AS ratecode_id, store_and_fwd_flag, passenger_count, trip_distance, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge, source_file
  FROM green_trips
  UNION ALL SELECT 'yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, RatecodeID, store_and_fwd_flag,
         passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         payment_type, congestion_surcharge, source_file FROM yellow_trips),
f AS (SELECT *, strptime(regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}') || '-01', '%Y-%m-%d') AS m,
             date_trunc('month', pickup_datetime) AS p FROM landed WHERE year(pickup_datetime) = 2019),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY pickup_datetime, dropoff_datetime, pu, dz, fare_amount
        ORDER BY m >= p DESC, taxi_type, vendor_id NULLS LAST, ratecode_id NULLS LAST, store_and_fwd_flag NULLS LAST,
                 passenger_count NULLS LAST, trip_distance NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST,
                 tolls_amount NULLS LAST, improvement_surcharge NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST,
                 congestion_surcharge NULLS LAST) AS n
      FROM f WHERE m <= p + INTERVAL 1 MONTH)
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, coalesce(payment_type_name, 'unknown') AS payment_type_name,
       COUNT(*) AS trip_count, SUM(total_amount) AS total_revenue, SUM(tip_amount) AS total_tips, AVG(trip_distance) AS avg_trip_distance
FROM r LEFT JOIN payment_lookup ON payment_type = payment_type_id WHERE n = 1 GROUP BY 1, 2, 3
"""
