"""Jobs over the raw trip tables: monthly loads, landing, rewrites and analytical answers.

Each registered job takes ``(spark, root)``, where ``root`` holds the raw
tables as ``{root}/{name}.parquet``. Tables a job writes go to a fresh folder
under the session's shared work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import calendar_date
from tripflow.operators import quality as q
from tripflow.plans import analytics as an
from tripflow.plans import loads as ld
from tripflow.session import work_dir
from tripflow.sinks.writers import (file_size_profile, write_jdbc, write_partitioned, write_repartitioned,
                                    write_replace)
from tripflow.sources.files import (create_external_table, footer_count, load_table, monthly_file_names,
                                   months_between)

# Parameters of the published answers.
GREEN_SHORT_TRIPS = ("2019-11-01 00:00:00", "2019-12-01 00:00:00", 1.0)
LONGEST_TRIP_CAP_MILES = 100.0
TOP_ZONE_DAY = "2019-11-18"
TOP_TIP_PICKUP_LOCATION = 161
HALF_YEAR_FILES = monthly_file_names("yellow", months_between("2020-01", "2020-06"))
NOVEMBER_FILE = "yellow_tripdata_2020-11.csv"
TRIPS_ON_DAY = "2020-11-15"
RAREST_K = 5
LOAD_MONTH = "2019-01"
BACKFILL_RANGE = ("2019-01", "2020-12")
FILE_PREFIX = "yellow_tripdata_2020-"
DROPOFF_RANGE = ("2020-03-01 00:00:00", "2020-03-15 00:00:00")


def _yellow(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "yellow_trips")


def _green(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "green_trips")


# ---------------------------------------------------------------- analytical answers

def short_trip_count(spark: SparkSession, root: str) -> DataFrame:
    """Green trips picked up in November 2019 with distance at most one mile."""
    start, end, miles = GREEN_SHORT_TRIPS
    return an.short_trip_count(_green(spark, root), "lpep_pickup_datetime", start, end, miles)


def longest_trip_day(spark: SparkSession, root: str) -> DataFrame:
    """Pickup day and distance of the longest green trip under 100 miles."""
    return an.longest_trip_day(_green(spark, root), "lpep_pickup_datetime", LONGEST_TRIP_CAP_MILES)


def top_zone_on_day(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zone with the largest green total amount on 2019-11-18."""
    return an.top_zone_on_day(_green(spark, root), load_table(spark, root, "taxi_zones"),
                              "lpep_pickup_datetime", TOP_ZONE_DAY)


def top_tip_dropoff_zone(spark: SparkSession, root: str) -> DataFrame:
    """Dropoff zone with the largest single green tip from zone 161's zone name."""
    return an.top_tip_dropoff(_green(spark, root), load_table(spark, root, "taxi_zones"),
                              TOP_TIP_PICKUP_LOCATION)


def distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pickup location ids in the yellow files of January to June 2020."""
    return an.distinct_values(an.in_files(_yellow(spark, root), HALF_YEAR_FILES), "PULocationID",
                              "distinct_pu_locations")


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a zero fare in the files of January to June 2020."""
    return an.count_where(an.in_files(_yellow(spark, root), HALF_YEAR_FILES),
                          F.col("fare_amount") == 0, "zero_fare_trips")


def trips_on_day(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips of the November 2020 file that started on 2020-11-15."""
    return an.trips_on_day(an.in_files(_yellow(spark, root), [NOVEMBER_FILE]), "tpep_pickup_datetime",
                           TRIPS_ON_DAY)


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Longest trip duration in hours within the November 2020 yellow file."""
    return an.longest_trip_hours(an.in_files(_yellow(spark, root), [NOVEMBER_FILE]),
                                 "tpep_pickup_datetime", "tpep_dropoff_datetime")


def rarest_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """The five zones with the fewest yellow pickups in the November 2020 file."""
    return an.rarest_pickup_zones(an.in_files(_yellow(spark, root), [NOVEMBER_FILE]),
                                  load_table(spark, root, "taxi_zones"), RAREST_K)


def trip_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow rows of January to June 2020, counted through an external table and a stored copy."""
    name = f"yellow_trips_external_{uuid.uuid4().hex[:12]}"
    external = create_external_table(spark, name, f"{root.rstrip('/')}/yellow_trips.parquet")
    half_year = an.in_files(external, HALF_YEAR_FILES)
    copy_path = work_dir(spark, "yellow_trips_2020h1")
    write_replace(half_year, copy_path)
    # The stored copy's count comes from its file footers.
    managed_rows = footer_count(spark, copy_path)
    external_rows = half_year.count()
    spark.sql(f"DROP TABLE {name}")  # external: only the catalog's entry goes, the files stay
    return spark.createDataFrame([(external_rows, managed_rows)], "external_rows bigint, managed_rows bigint")


# ---------------------------------------------------------------- loads

def _month_load(spark: SparkSession, root: str, service: str, month: str) -> DataFrame:
    trips = load_table(spark, root, f"{service}_trips")
    target = work_dir(spark, f"{service}_tripdata")
    for _ in range(2):  # a rerun must add nothing
        ld.load_month(trips, service, month, target)
    return spark.read.parquet(target).select(*ld.loaded_columns(service))


def yellow_month_load(spark: SparkSession, root: str) -> DataFrame:
    """One yellow month loaded twice with the insert-only merge; the target afterwards."""
    return _month_load(spark, root, "yellow", LOAD_MONTH)


def green_month_load(spark: SparkSession, root: str) -> DataFrame:
    """One green month loaded twice with the insert-only merge; the target afterwards."""
    return _month_load(spark, root, "green", LOAD_MONTH)


def backfill_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Backfill the yellow months of 2019-2020 into ``target`` and return the loaded table."""
    ld.backfill(_yellow(spark, root), "yellow", *BACKFILL_RANGE, target)
    return spark.read.parquet(target).select(*ld.loaded_columns("yellow"))


def monthly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """All yellow months of 2019-2020 loaded in one job, equal to loading them in order."""
    return backfill_table(spark, root, work_dir(spark, "yellow_tripdata_backfill"))


def rows_by_file_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Backfilled yellow rows whose file name starts with ``yellow_tripdata_2020-``."""
    loaded = monthly_backfill(spark, root)
    return loaded.agg(F.count_if(F.col("filename").startswith(FILE_PREFIX)).alias("row_count"))


def raw_trip_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every monthly file once, rebuild each service's raw table, report rows per file."""
    base = work_dir(spark, "raw_landing")
    return land_and_report(spark, root, base)


def land_and_report(spark: SparkSession, root: str, base: str) -> DataFrame:
    reports = []
    for service in ("yellow", "green", "fhv"):
        landing, raw_path = f"{base}/landing/{service}", f"{base}/raw/{service}"
        ld.land_files(load_table(spark, root, f"{service}_trips"), landing)
        raw = spark.read.option("mergeSchema", "true").parquet(landing)
        write_replace(raw, raw_path)
        reports.append(ld.files_report(spark.read.parquet(raw_path), service))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def dropoff_partitioned_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Yellow trips rewritten partitioned by dropoff day and sorted by vendor within each day."""
    yellow = _yellow(spark, root)
    write_partitioned(yellow.withColumn("dropoff_date", calendar_date("tpep_dropoff_datetime")),
                      target, "dropoff_date", cluster_by=["VendorID"])
    return spark.read.parquet(target).select(*yellow.columns, "dropoff_date")


def dropoff_day_partitioned_trips(spark: SparkSession, root: str) -> DataFrame:
    """The day-partitioned yellow table read back."""
    return dropoff_partitioned_table(spark, root, work_dir(spark, "yellow_by_dropoff_day"))


def vendors_in_dropoff_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors dropped off from 2020-03-01 00:00 to 2020-03-15 00:00, both included.

    Reads only the dropoff days of the range from the day-partitioned table.
    """
    table = dropoff_day_partitioned_trips(spark, root)
    return an.vendors_between(table, "tpep_dropoff_datetime", *DROPOFF_RANGE, partition_col="dropoff_date")


def trips_repartition_profile(spark: SparkSession, root: str) -> DataFrame:
    """The November 2020 yellow file rewritten as four files; file count, rows and mean size."""
    target = work_dir(spark, "yellow_2020_11_x4")
    write_repartitioned(an.in_files(_yellow(spark, root), [NOVEMBER_FILE]), target, 4)
    rows = spark.read.parquet(target).agg(F.count(F.lit(1))).scalar()
    return file_size_profile(spark, target).select(F.col("file_count").cast("bigint"), rows.alias("row_count"),
                                                   "avg_file_mb")


def payment_lookup_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the payment lookup with declared types; fail, writing nothing, on a NULL or repeated id."""
    lookup = load_table(spark, root, "payment_lookup").select(
        F.col("payment_type_id").cast("int"), F.col("payment_type_name"))
    report = q.with_status(q.run_checks("payment_lookup", lookup, [
        *q.not_null("payment_type_id", "payment_type_name"), q.unique("payment_type_id")]))
    q.raise_on_failures(report, "payment lookup checks")
    target = work_dir(spark, "payment_lookup")
    write_replace(lookup, target)
    return spark.read.parquet(target)


def copy_to_database(spark: SparkSession, root: str, url: str, properties: dict[str, str] | None = None,
                     batch_size: int = 10_000) -> None:
    """Copy the green trips and the zone lookup into database tables over JDBC.

    The trip table is created or replaced from the source schema, then rows
    are appended in batches of ``batch_size`` from every task in parallel; the
    zone table is replaced. A rerun leaves the same tables, not doubled ones.
    Column names keep their case (the JDBC dialect quotes them).
    """
    green = load_table(spark, root, "green_trips")
    write_jdbc(green.limit(0), url, "green_trips", mode="overwrite", properties=properties)
    write_jdbc(green, url, "green_trips", mode="append", batch_size=batch_size, properties=properties)
    write_jdbc(load_table(spark, root, "taxi_zones"), url, "taxi_zones", mode="overwrite",
               properties=properties)


# ---------------------------------------------------------------- the same questions as SQL (DuckDB)

_HALF_YEAR_IN = ", ".join(f"'{f}'" for f in HALF_YEAR_FILES)

SHORT_TRIP_COUNT_SQL = f"""
SELECT COUNT(*) AS trip_count FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '{GREEN_SHORT_TRIPS[0]}'
  AND lpep_pickup_datetime < TIMESTAMP '{GREEN_SHORT_TRIPS[1]}' AND trip_distance <= {GREEN_SHORT_TRIPS[2]}
"""

LONGEST_TRIP_DAY_SQL = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, trip_distance FROM green_trips
WHERE trip_distance < {LONGEST_TRIP_CAP_MILES}
ORDER BY trip_distance DESC, pickup_day ASC LIMIT 1
"""

TOP_ZONE_ON_DAY_SQL = f"""
SELECT z.Zone AS zone, SUM(t.total_amount) AS total_amount
FROM green_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '{TOP_ZONE_DAY}'
GROUP BY z.Zone ORDER BY total_amount DESC, zone ASC NULLS LAST LIMIT 1
"""

TOP_TIP_DROPOFF_ZONE_SQL = f"""
SELECT dz.Zone AS zone, MAX(t.tip_amount) AS largest_tip
FROM green_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = {TOP_TIP_PICKUP_LOCATION})
GROUP BY dz.Zone ORDER BY largest_tip DESC NULLS LAST, zone ASC NULLS LAST LIMIT 1
"""

DISTINCT_PICKUP_LOCATIONS_SQL = f"""
SELECT COUNT(DISTINCT PULocationID) AS distinct_pu_locations FROM yellow_trips
WHERE source_file IN ({_HALF_YEAR_IN})
"""

ZERO_FARE_COUNT_SQL = f"""
SELECT COUNT(*) FILTER (WHERE fare_amount = 0) AS zero_fare_trips FROM yellow_trips
WHERE source_file IN ({_HALF_YEAR_IN})
"""

TRIPS_ON_DAY_SQL = f"""
SELECT COUNT(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '{TRIPS_ON_DAY} 00:00:00'
                          AND tpep_pickup_datetime < TIMESTAMP '{TRIPS_ON_DAY} 00:00:00' + INTERVAL 1 DAY)
       AS trip_count
FROM yellow_trips WHERE source_file = '{NOVEMBER_FILE}'
"""

LONGEST_TRIP_HOURS_SQL = f"""
SELECT CAST(MAX(ROUND(CAST(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS DECIMAL(20,0))
                      / 3600, 2)) AS DOUBLE) AS max_hours
FROM yellow_trips WHERE source_file = '{NOVEMBER_FILE}'
"""

RAREST_PICKUP_ZONES_SQL = f"""
SELECT z.Zone AS zone, COUNT(*) AS pickups
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.source_file = '{NOVEMBER_FILE}'
GROUP BY z.Zone ORDER BY pickups ASC, zone ASC NULLS FIRST LIMIT {RAREST_K}
"""

TRIP_ROW_COUNT_SQL = f"""
SELECT COUNT(*) AS external_rows, COUNT(*) AS managed_rows FROM yellow_trips
WHERE source_file IN ({_HALF_YEAR_IN})
"""

VENDORS_IN_DROPOFF_RANGE_SQL = f"""
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '{DROPOFF_RANGE[0]}' AND TIMESTAMP '{DROPOFF_RANGE[1]}'
"""

DROPOFF_DAY_PARTITIONED_TRIPS_SQL = """
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips
"""

PAYMENT_LOOKUP_LOAD_SQL = """
SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_lookup
"""

RAW_TRIP_LANDING_SQL = """
SELECT 'yellow' AS service, source_file AS filename, COUNT(*) AS row_count FROM yellow_trips GROUP BY 2
UNION ALL
SELECT 'green', source_file, COUNT(*) FROM green_trips GROUP BY 2
UNION ALL
SELECT 'fhv', source_file, COUNT(*) FROM fhv_trips GROUP BY 2
"""

# Rows of each backfilled file whose hash no earlier file of the range holds.
MONTHLY_BACKFILL_COUNT_SQL = f"""
WITH tagged AS (
  SELECT md5(concat_ws('', coalesce(CAST(VendorID AS VARCHAR), ''),
                           coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
                           coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''),
                           coalesce(CAST(PULocationID AS VARCHAR), ''), coalesce(CAST(DOLocationID AS VARCHAR), ''),
                           coalesce(CAST(fare_amount AS VARCHAR), ''), coalesce(CAST(trip_distance AS VARCHAR), '')))
         AS h, source_file
  FROM yellow_trips
  WHERE source_file BETWEEN 'yellow_tripdata_{BACKFILL_RANGE[0]}.csv' AND 'yellow_tripdata_{BACKFILL_RANGE[1]}.csv'),
first AS (SELECT h, MIN(source_file) AS f FROM tagged GROUP BY h)
SELECT t.source_file AS filename, COUNT(*) AS row_count
FROM tagged t JOIN first USING (h) WHERE t.source_file = first.f GROUP BY 1
"""


def _row_hash_sql(prefix: str) -> str:
    fields = ["VendorID", f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime", "PULocationID",
              "DOLocationID", "fare_amount", "trip_distance"]
    return "md5(concat_ws('', " + ", ".join(f"coalesce(CAST({f} AS VARCHAR), '')" for f in fields) + "))"


def _month_load_sql(service: str, prefix: str) -> str:
    columns = ", ".join(f.name for f in ld.SCHEMAS[service].fields)
    return (f"SELECT {_row_hash_sql(prefix)} AS unique_row_id, source_file AS filename, {columns} "
            f"FROM {service}_trips WHERE source_file = '{service}_tripdata_{LOAD_MONTH}.csv'")


YELLOW_MONTH_LOAD_SQL = _month_load_sql("yellow", "tpep")
GREEN_MONTH_LOAD_SQL = _month_load_sql("green", "lpep")

MONTHLY_BACKFILL_SQL = f"""
WITH tagged AS (
  SELECT {_row_hash_sql("tpep")} AS unique_row_id, source_file AS filename,
         {", ".join(f.name for f in ld.YELLOW_SCHEMA.fields)}
  FROM yellow_trips
  WHERE source_file BETWEEN 'yellow_tripdata_{BACKFILL_RANGE[0]}.csv' AND 'yellow_tripdata_{BACKFILL_RANGE[1]}.csv'),
first AS (SELECT unique_row_id, MIN(filename) AS first_file FROM tagged GROUP BY 1)
SELECT t.* FROM tagged t JOIN first f ON t.unique_row_id = f.unique_row_id AND t.filename = f.first_file
"""

ROWS_BY_FILE_PREFIX_SQL = f"""
SELECT COUNT(*) FILTER (WHERE starts_with(filename, '{FILE_PREFIX}')) AS row_count FROM ({MONTHLY_BACKFILL_SQL})
"""
