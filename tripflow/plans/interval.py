"""The interval job: land monthly files, stage one time window, report per day.

A run covers ``[start, end)``. Ingestion appends every monthly file touching
the window to a landing table; staging keeps the latest extraction of each
trip inside the window and replaces that window in the staged table; the
report replaces the window's dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import calendar_date, fill_default, wall_clock
from tripflow.operators import quality as q
from tripflow.operators.relational import first_per_key, sized_broadcast, snake_case, union_by_name, unify_time_columns
from tripflow.sources.files import read_monthly

LANDING_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime",
    "lpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
    "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "trip_type",
    "congestion_surcharge", "source_file", "taxi_type", "extracted_at", "pickup_datetime",
    "dropoff_datetime"]

DEDUP_KEY = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "fare_amount"]

STAGED_COLUMNS = [
    ("pickup_datetime", "pickup_datetime"), ("dropoff_datetime", "dropoff_datetime"),
    ("taxi_type", "taxi_type"), ("vendor_id", "vendor_id"), ("ratecode_id", "ratecode_id"),
    ("store_and_fwd_flag", "store_and_fwd_flag"), ("pickup_location_id", "pu_location_id"),
    ("dropoff_location_id", "do_location_id"), ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"), ("fare_amount", "fare_amount"), ("extra", "extra"),
    ("mta_tax", "mta_tax"), ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"), ("total_amount", "total_amount"),
    ("payment_type", "payment_type"), ("payment_type_name", "payment_type_name"),
    ("congestion_surcharge", "congestion_surcharge"), ("extracted_at", "extracted_at")]
STAGED = [name for name, _ in STAGED_COLUMNS]

REPORT_KEY = ["trip_date", "taxi_type", "payment_type_name"]


def run_time() -> dt.datetime:
    """One extraction time for a whole run (UTC wall clock, whole seconds)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def ingest(trips_by_type: dict[str, DataFrame], start: str, end: str,
           extracted_at: dt.datetime | None = None) -> DataFrame:
    """Rows of every monthly file of each taxi type from ``start``'s month to ``end``'s.

    Tagged with the taxi type and one extraction time, with unified pickup
    and dropoff columns; columns are aligned by name across types.
    """
    extracted_at = extracted_at or run_time()
    parts = []
    for taxi_type, trips in trips_by_type.items():
        month_rows = read_monthly(trips, taxi_type, start, end)
        parts.append(month_rows.withColumns({"taxi_type": F.lit(taxi_type),
                                             "extracted_at": wall_clock(extracted_at)}))
    landed = unify_time_columns(union_by_name(parts))
    cols = []
    for c in LANDING_COLUMNS:
        col = F.col(c) if c in landed.columns else F.lit(None)
        if c == "payment_type":
            col = col.cast("double")
        elif c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime",
                   "lpep_dropoff_datetime", "extracted_at", "pickup_datetime", "dropoff_datetime"):
            col = col.cast("timestamp_ntz")
        cols.append(col.alias(c))
    return landed.select(*cols)


def stage(extracts: DataFrame, payments: DataFrame, start: str, end: str) -> DataFrame:
    """Trips picked up in ``[start, end)``: the latest extraction of each, with the payment name.

    Trips are identified by pickup and dropoff times, both zones and the fare
    (NULL equal to NULL); the taxi type is not part of that identity. Ties on
    the extraction time go to the taxi type, then the smallest other values.
    """
    t = F.col("pickup_datetime")
    window = extracts.filter(t.isNotNull() & (t >= wall_clock(start)) & (t < wall_clock(end)))
    tie_breakers = [src for _, src in STAGED_COLUMNS
                    if src not in DEDUP_KEY and src not in ("extracted_at", "taxi_type", "payment_type_name")]
    latest = first_per_key(window, DEDUP_KEY, [F.col("extracted_at").desc_nulls_last(),
                                               F.col("taxi_type").asc_nulls_last(),
                                               *[F.col(c).asc_nulls_last() for c in tie_breakers]])
    names = payments.select(F.col("payment_type_id").alias("_pid"), F.col("payment_type_name"))
    joined = latest.join(sized_broadcast(names), F.col("payment_type") == F.col("_pid"), "left")
    return joined.select(*[F.col(src).alias(name) for name, src in STAGED_COLUMNS])


def landed_extracts(landed: DataFrame) -> DataFrame:
    """The landing table with the column names that ``stage`` reads."""
    return landed.toDF(*[snake_case(c) for c in landed.columns])


def staging_checks(staged: DataFrame) -> DataFrame:
    """The staged trips' declared checks, one row each."""
    return q.run_checks("staging", staged, [*q.not_null("pickup_datetime", "taxi_type"), q.non_negative("trip_distance")])


def daily_report(staged: DataFrame) -> DataFrame:
    """Per pickup day, taxi type and payment name ('unknown' for NULL): trips, revenue, tips, distance."""
    keyed = staged.withColumns({"trip_date": calendar_date("pickup_datetime"),
                                "payment_type_name": fill_default("payment_type_name", "unknown")})
    return keyed.groupBy(*REPORT_KEY).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        F.avg("trip_distance").alias("avg_trip_distance"))


def dates_between(report: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Report rows with ``trip_date`` from ``first_day`` to ``last_day``, both included."""
    d = F.col("trip_date")
    return report.filter((d >= F.lit(first_day).cast("date")) & (d <= F.lit(last_day).cast("date")))


def quality_report(payments: DataFrame, staged: DataFrame, report: DataFrame,
                   start: str, end: str) -> DataFrame:
    """The interval job's declared checks, one row each: asset, check_name, column_name, failures, status."""
    t = F.col("pickup_datetime")
    parts: Sequence[DataFrame] = [
        q.run_checks("payment_lookup", payments, [*q.not_null("payment_type_id"), q.unique("payment_type_id"),
                                                  *q.not_null("payment_type_name")]),
        staging_checks(staged),
        q.run_checks("report", report, [q.non_negative("trip_count")]),
        staged.agg(F.count_if(t.isNull() & (t >= wall_clock(start)) & (t < wall_clock(end))).alias("n"))
        .select(F.lit("staging").alias("model"), F.lit("all_trips_have_pickup_datetime").alias("test"),
                F.lit(None).cast("string").alias("column_name"),
                F.when(F.col("n") != 0, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("failures")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return q.with_status(out).select(F.col("model").alias("asset"), F.col("test").alias("check_name"),
                                     "column_name", "failures", "status")
