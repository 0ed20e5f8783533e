"""Warehouse jobs over a folder of raw tables.

Each job takes ``(spark, root)``: ``root`` holds the raw tables as
``{root}/{name}.parquet``. Jobs whose output is a stored model write it under
the session's shared work folder and return the stored table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import quality as q
from tripflow.plans import warehouse as wh
from tripflow.session import work_dir
from tripflow.sinks.writers import (materialize, merge_upsert, rows_after_high_water,
                                    table_exists, write_partitioned)
from tripflow.sources.files import create_view, load_table

# Parameters of the published reports.
BEST_ZONE_SERVICE, BEST_ZONE_YEAR = "Green", 2020
TRIPS_IN_MONTH_SERVICE, TRIPS_IN_MONTH = "Green", "2019-10"
FRESHNESS_NOW = "2021-01-02 00:00:00"


# ---------------------------------------------------------------- lazy model graph

def staged_green(spark: SparkSession, root: str, added: Mapping[str, Column] | None = None) -> DataFrame:
    return wh.stage_green(load_table(spark, root, "green_trips"), added=added)


def staged_yellow(spark: SparkSession, root: str, added: Mapping[str, Column] | None = None) -> DataFrame:
    return wh.stage_yellow(load_table(spark, root, "yellow_trips"), added=added)


def unioned(spark: SparkSession, root: str, added: Mapping[str, Column] | None = None) -> DataFrame:
    return wh.trips_unioned(staged_green(spark, root, added), staged_yellow(spark, root, added))


def enriched(spark: SparkSession, root: str, added: Mapping[str, Column] | None = None) -> DataFrame:
    return wh.trips_enriched(unioned(spark, root, added), load_table(spark, root, "payment_type_lookup"))


def zones(spark: SparkSession, root: str) -> DataFrame:
    return wh.dim_zones(load_table(spark, root, "taxi_zones"))


def fact(spark: SparkSession, root: str) -> DataFrame:
    return wh.fact_trips(enriched(spark, root), zones(spark, root))


def mart(spark: SparkSession, root: str) -> DataFrame:
    return wh.monthly_zone_revenue(fact(spark, root))


# ---------------------------------------------------------------- registered jobs

def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips, exposed as the view ``stg_green_tripdata``."""
    return create_view(staged_green(spark, root), "stg_green_tripdata")


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips, exposed as the view ``stg_yellow_tripdata``."""
    return create_view(staged_yellow(spark, root), "stg_yellow_tripdata")


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips, exposed as the view ``stg_fhv_tripdata``."""
    return create_view(wh.stage_fhv(load_table(spark, root, "fhv_trips")), "stg_fhv_tripdata")


def fhv_staged_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of staged for-hire trips."""
    return stage_fhv_trips(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


def fhv_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips per pickup month and dispatching base, from the staged for-hire view."""
    return wh.fhv_monthly_trips(stage_fhv_trips(spark, root))


def trips_unioned_table(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow trips in one stored table tagged by service."""
    return materialize(unioned(spark, root), work_dir(spark, "trips_unioned"))


def trips_enriched_table(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trips with ids and payment names, stored; trip_id checked unique."""
    stored = materialize(enriched(spark, root), work_dir(spark, "trips_enriched"))
    report = q.with_status(q.run_checks("trips_enriched", stored, [q.unique("trip_id")]))
    q.raise_on_failures(report, "trips_enriched tests")
    return stored


def zone_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension, stored; location_id checked unique and not NULL."""
    stored = materialize(zones(spark, root), work_dir(spark, "dim_zones"))
    report = q.with_status(q.run_checks("zone_dimension", stored,
                                        [*q.not_null("location_id"), q.unique("location_id")]))
    q.raise_on_failures(report, "zone_dimension tests")
    return stored


def build_fact(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Full build of the trip fact into ``target`` (partitioned by pickup month).

    The declared contract is enforced before anything is written.
    """
    built = q.enforce_contract(fact(spark, root), wh.FACT_CONTRACT)
    write_partitioned(wh.with_pickup_month(built), target, "pickup_month")
    return read_fact(spark, target, merge_schema=False)


def read_fact(spark: SparkSession, target: str, merge_schema: bool = True) -> DataFrame:
    """The stored fact with all columns it has gained; ``merge_schema`` finds those that older partitions lack."""
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    stored = reader.parquet(target).drop("pickup_month")
    return stored.select(*wh.FACT, *wh.beyond(stored, wh.FACT))


def trip_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """The 27-column trip fact, written as a table; trip_id checked unique and not NULL."""
    stored = build_fact(spark, root, work_dir(spark, "fct_trips"))
    report = q.with_status(q.run_checks("trip_fact_build", stored,
                                        [*q.not_null("trip_id"), q.unique("trip_id")]))
    q.raise_on_failures(report, "trip_fact_build tests")
    return stored


def update_fact(spark: SparkSession, root: str, target: str, added: Mapping[str, Column] | None = None) -> DataFrame:
    """Incremental fact update: trips picked up after the fact's latest pickup, merged on trip_id.

    Matching trip ids are replaced, others inserted; only the pickup months
    the new trips touch are read and rewritten. ``added`` names columns that the
    model has gained, made from the raw ones: the table gains them too, and trips
    stored before read them as NULL. An absent or empty target is a full load.
    """
    existing = spark.read.option("mergeSchema", "true").parquet(target) if table_exists(spark, target) else None
    new = rows_after_high_water(enriched(spark, root, added), existing, "pickup_datetime")
    new_fact = q.enforce_contract(wh.fact_trips(new, zones(spark, root)), wh.FACT_CONTRACT, new_columns=True)
    merge_upsert(materialize(wh.with_pickup_month(new_fact), work_dir(spark, "new_trips")), target, key=["trip_id"], partition_by=["pickup_month"])
    return read_fact(spark, target)


def vendor_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fact vendors with names, stored."""
    return materialize(wh.dim_vendors(fact(spark, root)), work_dir(spark, "dim_vendors"))


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The monthly zone revenue mart, stored; its key combination checked unique."""
    stored = materialize(mart(spark, root), work_dir(spark, "fct_monthly_zone_revenue"))
    report = q.with_status(q.run_checks("monthly_zone_revenue", stored,
                                        [q.unique_combination(*wh.MART_KEY)]))
    q.raise_on_failures(report, "monthly_zone_revenue tests")
    return stored


def best_zone_in_year(spark: SparkSession, root: str) -> DataFrame:
    """Zone with the most green revenue in 2020, from the mart."""
    return wh.best_zone_in_year(mart(spark, root), BEST_ZONE_SERVICE, BEST_ZONE_YEAR)


def trips_in_month(spark: SparkSession, root: str) -> DataFrame:
    """Green trips in 2019-10, from the mart."""
    return wh.trips_in_month(mart(spark, root), TRIPS_IN_MONTH_SERVICE, TRIPS_IN_MONTH)


def fact_schema_contract(spark: SparkSession, root: str) -> DataFrame:
    """Contract report of the built fact, one row per declared (or undeclared) column.

    The fact is written only when every column conforms; otherwise the write
    is refused and the report shows why.
    """
    built = fact(spark, root)
    report = q.contract_report(built, wh.FACT_CONTRACT)
    if all(r["ok"] for r in report.select("ok").collect()):
        build_fact(spark, root, work_dir(spark, "fct_trips"))
    return report


def warehouse_tests(spark: SparkSession, root: str, raise_on_failure: bool = False) -> DataFrame:
    """The warehouse's 33 declared data tests, one report row each.

    The enriched trips and the fact are stored first, as a build would, so the
    checks read tables instead of recomputing the models.
    """
    green, yellow = staged_green(spark, root), staged_yellow(spark, root)
    enr = materialize(enriched(spark, root), work_dir(spark, "trips_enriched"))
    zdim = zones(spark, root)
    fct = materialize(wh.fact_trips(enr, zdim), work_dir(spark, "fct_trips"))
    vend = wh.dim_vendors(fct)
    mrt = wh.monthly_zone_revenue(fct)
    lookup = load_table(spark, root, "payment_type_lookup")
    services = ["Green", "Yellow"]
    trip_not_null = q.not_null("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")
    parts = [
        q.run_checks("stage_green_trips", green, q.not_null("vendor_id", "pickup_datetime")),
        q.run_checks("stage_yellow_trips", yellow, q.not_null("vendor_id", "pickup_datetime")),
        q.run_checks("trips_enriched", enr, [*trip_not_null, q.unique("trip_id"),
                                             q.accepted_values("service_type", services)]),
        q.run_checks("trip_fact_build", fct, [*trip_not_null, q.unique("trip_id"),
                                              q.accepted_values("service_type", services),
                                              q.relationships("pickup_location_id", zdim, "location_id"),
                                              q.relationships("dropoff_location_id", zdim, "location_id")]),
        q.run_checks("zone_dimension", zdim, [*q.not_null("location_id"), q.unique("location_id")]),
        q.run_checks("vendor_dimension", vend, [*q.not_null("vendor_id"), q.unique("vendor_id")]),
        q.run_checks("monthly_zone_revenue", mrt, [
            *q.not_null("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
                        "total_monthly_trips"),
            q.accepted_values("service_type", services), q.unique_combination(*wh.MART_KEY)]),
        q.run_checks("payment_type_lookup", lookup, [*q.not_null("payment_type"), q.unique("payment_type")]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = q.with_status(report)
    return q.raise_on_failures(report, "warehouse tests") if raise_on_failure else report


def source_freshness(spark: SparkSession, root: str, now: str = FRESHNESS_NOW,
                     raise_on_failure: bool = False) -> DataFrame:
    """Freshness of each raw trip source from its newest pickup: pass, warn (>24 h), error (>48 h)."""
    sources = [("yellow", "yellow_trips", "tpep_pickup_datetime"),
               ("green", "green_trips", "lpep_pickup_datetime"),
               ("fhv", "fhv_trips", "pickup_datetime")]
    parts = [q.check_freshness(load_table(spark, root, table), column, now)
             .select(F.lit(name).alias("source"), "max_loaded_at", "age_hours", "status")
             for name, table, column in sources]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    if raise_on_failure:
        rows = report.collect()
        errors = [r["source"] for r in rows if r["status"] == "error"]
        if errors:
            raise q.CheckFailed(f"stale sources: {errors}")
    return report


# ---------------------------------------------------------------- the same questions as SQL (DuckDB)
# The same models written as plain SQL over the raw tables, used by the tests
# as an independent statement of what each job returns.

STAGED_GREEN_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       TRY_CAST(ROUND(RatecodeID) AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(ROUND(passenger_count) AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
       TRY_CAST(ROUND(trip_type) AS INTEGER) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
       CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
       TRY_CAST(ROUND(payment_type) AS INTEGER) AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STAGED_YELLOW_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(ROUND(RatecodeID) AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(ROUND(passenger_count) AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
       CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
       CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STAGED_FHV_SQL = """
SELECT dispatching_base_num, Affiliated_base_number AS affiliated_base_number, pickup_datetime,
       dropOff_datetime AS dropoff_datetime, PUlocationID AS pickup_location_id,
       DOlocationID AS dropoff_location_id, SR_Flag AS sr_flag
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

FHV_STAGED_COUNT_SQL = f"SELECT COUNT(*) AS row_count FROM ({STAGED_FHV_SQL})"

FHV_MONTHLY_TRIPS_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, dispatching_base_num,
       COUNT(*) AS trips, COUNT(DISTINCT pickup_location_id) AS pickup_zones
FROM ({STAGED_FHV_SQL}) GROUP BY 1, 2
"""

UNIONED_SQL = f"""
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       payment_type, 'Green' AS service_type FROM ({STAGED_GREEN_SQL})
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, 1 AS trip_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)) AS ehail_fee,
       improvement_surcharge, total_amount, payment_type, 'Yellow' AS service_type
FROM ({STAGED_YELLOW_SQL})
"""

ENRICHED_SQL = f"""
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
      ORDER BY dropoff_datetime ASC NULLS LAST, rate_code_id ASC NULLS LAST,
               dropoff_location_id ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
               passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST,
               fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
               tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
               improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST,
               payment_type ASC NULLS LAST) AS rn
  FROM ({UNIONED_SQL}))
SELECT md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), '_null_'),
                          coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_null_'),
                          coalesce(CAST(pickup_location_id AS VARCHAR), '_null_'),
                          coalesce(service_type, '_null_'))) AS trip_id,
       vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, CAST(coalesce(r.payment_type, 0) AS INTEGER) AS payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM ranked r LEFT JOIN payment_type_lookup p ON coalesce(r.payment_type, 0) = p.payment_type
WHERE rn = 1
"""

ZONE_DIMENSION_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

FACT_SQL = f"""
SELECT e.trip_id, e.vendor_id, e.service_type, e.rate_code_id, e.pickup_location_id,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, e.dropoff_location_id,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, e.pickup_datetime, e.dropoff_datetime,
       e.store_and_fwd_flag, e.passenger_count, e.trip_distance, e.trip_type,
       date_diff('minute', date_trunc('minute', e.pickup_datetime),
                 date_trunc('minute', e.dropoff_datetime)) AS trip_duration_minutes,
       e.fare_amount, e.extra, e.mta_tax, e.tip_amount, e.tolls_amount, e.ehail_fee,
       e.improvement_surcharge, e.total_amount, e.payment_type, e.payment_type_description
FROM ({ENRICHED_SQL}) e
LEFT JOIN ({ZONE_DIMENSION_SQL}) pz ON e.pickup_location_id = pz.location_id
LEFT JOIN ({ZONE_DIMENSION_SQL}) dz ON e.dropoff_location_id = dz.location_id
"""

VENDOR_DIMENSION_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({FACT_SQL})
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       CAST(SUM(fare_amount) AS DECIMAL(38,3)) AS revenue_monthly_fare,
       CAST(SUM(extra) AS DECIMAL(38,3)) AS revenue_monthly_extra,
       CAST(SUM(mta_tax) AS DECIMAL(38,3)) AS revenue_monthly_mta_tax,
       CAST(SUM(tip_amount) AS DECIMAL(38,3)) AS revenue_monthly_tip_amount,
       CAST(SUM(tolls_amount) AS DECIMAL(38,3)) AS revenue_monthly_tolls_amount,
       CAST(SUM(ehail_fee) AS DECIMAL(38,3)) AS revenue_monthly_ehail_fee,
       CAST(SUM(improvement_surcharge) AS DECIMAL(38,3)) AS revenue_monthly_improvement_surcharge,
       CAST(SUM(total_amount) AS DECIMAL(38,3)) AS revenue_monthly_total_amount,
       COUNT(*) AS total_monthly_trips,
       AVG(passenger_count) AS avg_monthly_passenger_count,
       AVG(CAST(trip_distance AS DOUBLE)) AS avg_monthly_trip_distance
FROM ({FACT_SQL})
GROUP BY 1, 2, 3
"""

BEST_ZONE_IN_YEAR_SQL = f"""
SELECT pickup_zone, CAST(SUM(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS total_revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = '{BEST_ZONE_SERVICE}' AND year(revenue_month) = {BEST_ZONE_YEAR}
GROUP BY pickup_zone ORDER BY total_revenue DESC, pickup_zone ASC LIMIT 1
"""

TRIPS_IN_MONTH_SQL = f"""
SELECT CAST(SUM(total_monthly_trips) AS BIGINT) AS total_trips
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = '{TRIPS_IN_MONTH_SERVICE}' AND revenue_month = DATE '{TRIPS_IN_MONTH}-01'
"""


def _not_null_sql(model: str, source: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, 'not_null' AS test, '{column}' AS column_name, "
            f"COUNT(*) FILTER (WHERE {column} IS NULL) AS failures FROM ({source})")


def _unique_sql(model: str, source: str, column: str) -> str:
    return (f"SELECT '{model}', 'unique', '{column}', (SELECT COUNT(*) FROM (SELECT {column} FROM ({source}) "
            f"WHERE {column} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))")


def _accepted_sql(model: str, source: str, column: str, values: str) -> str:
    return (f"SELECT '{model}', 'accepted_values', '{column}', COUNT(DISTINCT {column}) FILTER "
            f"(WHERE {column} IS NOT NULL AND {column} NOT IN ({values})) FROM ({source})")


def _relationship_sql(model: str, source: str, column: str) -> str:
    return (f"SELECT '{model}', 'relationships', '{column}', COUNT(*) FROM ({source}) s "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT LocationID FROM taxi_zones)")


_SERVICES = "'Green', 'Yellow'"
_TRIP_COLUMNS = ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")

WAREHOUSE_DATA_TESTS_SQL = "SELECT model, test, column_name, CAST(failures AS BIGINT) AS failures, " \
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n" + "\nUNION ALL ".join([
        _not_null_sql("stage_green_trips", STAGED_GREEN_SQL, "vendor_id"),
        _not_null_sql("stage_green_trips", STAGED_GREEN_SQL, "pickup_datetime"),
        _not_null_sql("stage_yellow_trips", STAGED_YELLOW_SQL, "vendor_id"),
        _not_null_sql("stage_yellow_trips", STAGED_YELLOW_SQL, "pickup_datetime"),
        *[_not_null_sql("trips_enriched", ENRICHED_SQL, c) for c in _TRIP_COLUMNS],
        _unique_sql("trips_enriched", ENRICHED_SQL, "trip_id"),
        _accepted_sql("trips_enriched", ENRICHED_SQL, "service_type", _SERVICES),
        *[_not_null_sql("trip_fact_build", FACT_SQL, c) for c in _TRIP_COLUMNS],
        _unique_sql("trip_fact_build", FACT_SQL, "trip_id"),
        _accepted_sql("trip_fact_build", FACT_SQL, "service_type", _SERVICES),
        _relationship_sql("trip_fact_build", FACT_SQL, "pickup_location_id"),
        _relationship_sql("trip_fact_build", FACT_SQL, "dropoff_location_id"),
        _not_null_sql("zone_dimension", ZONE_DIMENSION_SQL, "location_id"),
        _unique_sql("zone_dimension", ZONE_DIMENSION_SQL, "location_id"),
        _not_null_sql("vendor_dimension", VENDOR_DIMENSION_SQL, "vendor_id"),
        _unique_sql("vendor_dimension", VENDOR_DIMENSION_SQL, "vendor_id"),
        *[_not_null_sql("monthly_zone_revenue", MONTHLY_ZONE_REVENUE_SQL, c)
          for c in ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
                    "total_monthly_trips")],
        _accepted_sql("monthly_zone_revenue", MONTHLY_ZONE_REVENUE_SQL, "service_type", _SERVICES),
        "SELECT 'monthly_zone_revenue', 'unique_combination', 'pickup_zone,revenue_month,service_type', "
        f"(SELECT COUNT(*) FROM (SELECT 1 FROM ({MONTHLY_ZONE_REVENUE_SQL}) GROUP BY pickup_zone, revenue_month, "
        "service_type HAVING COUNT(*) > 1))",
        _not_null_sql("payment_type_lookup", "SELECT * FROM payment_type_lookup", "payment_type"),
        _unique_sql("payment_type_lookup", "SELECT * FROM payment_type_lookup", "payment_type"),
    ]) + "\n)"

SOURCE_FRESHNESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source, MAX({column}) AS max_loaded_at,
       epoch(TIMESTAMP '{FRESHNESS_NOW}' - MAX({column})) / 3600.0 AS age_hours,
       CASE WHEN MAX({column}) IS NULL THEN 'error'
            WHEN epoch(TIMESTAMP '{FRESHNESS_NOW}' - MAX({column})) / 3600.0 > 48 THEN 'error'
            WHEN epoch(TIMESTAMP '{FRESHNESS_NOW}' - MAX({column})) / 3600.0 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM {table}""" for name, table, column in [("yellow", "yellow_trips", "tpep_pickup_datetime"),
                                            ("green", "green_trips", "lpep_pickup_datetime"),
                                            ("fhv", "fhv_trips", "pickup_datetime")])
