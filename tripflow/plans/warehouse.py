"""The trip warehouse: staging, union, enrichment, the trip fact, dimensions and marts.

Every function maps DataFrames to a DataFrame, so a whole build composes
into one lazy plan: two shuffles (the per-trip dedup and the mart aggregate),
with the zone and payment lookups broadcast after a bounded size check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripflow.functions.columns import (
    MONEY,
    exact_sum,
    fill_default,
    map_codes,
    minute_boundaries,
    month_start,
    round_to_int,
    surrogate_key,
    to_decimal,
    wall_clock,
)
from tripflow.operators.quality import ColumnContract
from tripflow.operators.relational import first_per_key, lookup_roles, sized_broadcast

# Vendor codes and names of the vendor dimension; other codes have no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]

GREEN_STAGED = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
                "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type"]

YELLOW_STAGED = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                 "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                 "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "payment_type"]

UNIONED = [*GREEN_STAGED, "service_type"]

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

ENRICHED = ["trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
            "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
            "passenger_count", "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type",
            "payment_type_description"]

# The trip fact's declared columns and types, in table order.
FACT_CONTRACT = [
    ColumnContract("trip_id", "string"),
    ColumnContract("vendor_id", "int"),
    ColumnContract("service_type", "string"),
    ColumnContract("rate_code_id", "int"),
    ColumnContract("pickup_location_id", "int"),
    ColumnContract("pickup_borough", "string"),
    ColumnContract("pickup_zone", "string"),
    ColumnContract("dropoff_location_id", "int"),
    ColumnContract("dropoff_borough", "string"),
    ColumnContract("dropoff_zone", "string"),
    ColumnContract("pickup_datetime", "timestamp_ntz"),
    ColumnContract("dropoff_datetime", "timestamp_ntz"),
    ColumnContract("store_and_fwd_flag", "string"),
    ColumnContract("passenger_count", "int"),
    ColumnContract("trip_distance", "decimal(18,3)"),
    ColumnContract("trip_type", "int"),
    ColumnContract("trip_duration_minutes", "bigint"),
    ColumnContract("fare_amount", "decimal(18,3)"),
    ColumnContract("extra", "decimal(18,3)"),
    ColumnContract("mta_tax", "decimal(18,3)"),
    ColumnContract("tip_amount", "decimal(18,3)"),
    ColumnContract("tolls_amount", "decimal(18,3)"),
    ColumnContract("ehail_fee", "decimal(18,3)"),
    ColumnContract("improvement_surcharge", "decimal(18,3)"),
    ColumnContract("total_amount", "decimal(18,3)"),
    ColumnContract("payment_type", "int"),
    ColumnContract("payment_type_description", "string"),
]
FACT = [c.name for c in FACT_CONTRACT]

MART_KEY = ["pickup_zone", "revenue_month", "service_type"]


def _int(df: DataFrame, name: str, strict: bool) -> Column:
    """Integer cast of a source column: integral types cast directly, others round half away."""
    if isinstance(df.schema[name].dataType, IntegralType):
        c = F.col(name)
        return c.cast("int") if strict else c.try_cast("int")
    return round_to_int(name, strict=strict)


def _sample(df: DataFrame, column: str, sample_month: str | None) -> DataFrame:
    if not sample_month:
        return df
    start = wall_clock(f"{sample_month}-01")
    end = F.add_months(F.lit(f"{sample_month}-01").cast("date"), 1).cast("timestamp_ntz")
    return df.filter((F.col(column) >= start) & (F.col(column) < end))


def stage_green(raw: DataFrame, sample_month: str | None = None, added: Mapping[str, Column] | None = None) -> DataFrame:
    """Raw green rows as 19 typed, canonically named columns; rows without a vendor dropped.

    Rate code, trip type and payment type are safe casts (NULL instead of a
    failure); the other integers are strict. Money and distance become
    ``decimal(18,3)``. ``sample_month`` (``yyyy-MM``) keeps one month of pickups.
    ``added`` names columns that the model gains, made from the raw ones; the
    later steps carry them along.
    """
    df = _sample(raw.filter(F.col("VendorID").isNotNull()), "lpep_pickup_datetime", sample_month)
    return df.select(
        _int(df, "VendorID", True).alias("vendor_id"),
        _int(df, "RatecodeID", False).alias("rate_code_id"),
        _int(df, "PULocationID", True).alias("pickup_location_id"),
        _int(df, "DOLocationID", True).alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        _int(df, "passenger_count", True).alias("passenger_count"),
        to_decimal("trip_distance").alias("trip_distance"),
        _int(df, "trip_type", False).alias("trip_type"),
        *[to_decimal(c).alias(c) for c in MONEY_COLUMNS],
        _int(df, "payment_type", False).alias("payment_type"),
        *[column.alias(name) for name, column in (added or {}).items()],
    )


def stage_yellow(raw: DataFrame, sample_month: str | None = None, added: Mapping[str, Column] | None = None) -> DataFrame:
    """Raw yellow rows as 17 typed columns (no trip type or e-hail fee) and those ``added``; strict casts."""
    df = _sample(raw.filter(F.col("VendorID").isNotNull()), "tpep_pickup_datetime", sample_month)
    return df.select(
        _int(df, "VendorID", True).alias("vendor_id"),
        _int(df, "RatecodeID", True).alias("rate_code_id"),
        _int(df, "PULocationID", True).alias("pickup_location_id"),
        _int(df, "DOLocationID", True).alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        _int(df, "passenger_count", True).alias("passenger_count"),
        to_decimal("trip_distance").alias("trip_distance"),
        *[to_decimal(c).alias(c) for c in MONEY_COLUMNS if c != "ehail_fee"],
        _int(df, "payment_type", True).alias("payment_type"),
        *[column.alias(name) for name, column in (added or {}).items()],
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire rows renamed to snake case; rows without a dispatching base dropped."""
    return raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").alias("pickup_location_id"),
        F.col("DOlocationID").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"),
    )


def fhv_monthly_trips(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips per pickup month and dispatching base, with pickup zones seen.

    A base that dominates the table is combined map-side before the shuffle,
    so it costs one partial row per task.
    """
    return (staged_fhv.groupBy(month_start("pickup_datetime").alias("pickup_month"), "dispatching_base_num")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_distinct("pickup_location_id").alias("pickup_zones")))


def beyond(df: DataFrame, declared: Sequence[str]) -> list[str]:
    """Columns that the model has gained over the declared ones."""
    return [c for c in df.columns if c not in declared]


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one table tagged 'Green' / 'Yellow'.

    Yellow rows get trip type 1 and an e-hail fee of 0.
    """
    y = yellow.withColumns({"trip_type": F.lit(1).cast("int"),
                            "ehail_fee": F.lit(0).cast(MONEY),
                            "service_type": F.lit("Yellow")})
    g = green.withColumn("service_type", F.lit("Green"))
    columns = [*UNIONED, *beyond(g, UNIONED)]
    return g.select(*columns).unionByName(y.select(*columns))


def kept_order(columns: Sequence[str]) -> list[str]:
    """The columns that decide which row of a trip is kept: the smallest values in this order, NULL last."""
    return ["dropoff_datetime", *[c for c in columns if c not in TRIP_KEY and c != "dropoff_datetime"]]


def trips_enriched(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """One row per (vendor, pickup time, pickup zone, service) with a trip id and payment name.

    The kept row has the earliest dropoff (NULL last), then the smallest other
    values. A NULL payment type becomes 0; a code with no lookup row is
    described as 'Unknown'.
    """
    added = beyond(unioned, UNIONED)
    kept = first_per_key(unioned, TRIP_KEY, [F.col(c).asc_nulls_last() for c in kept_order([*UNIONED, *added])])
    lookup = payment_types.select(F.col("payment_type").cast("int").alias("_pt"),
                                  F.col("description").alias("_desc"))
    out = (kept.withColumns({"payment_type": fill_default("payment_type", 0).cast("int"),
                             "trip_id": surrogate_key(TRIP_KEY)})
           .join(sized_broadcast(lookup), F.col("payment_type") == F.col("_pt"), "left")
           .withColumn("payment_type_description", fill_default("_desc", "Unknown")))
    return out.select(*ENRICHED, *added)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: ``location_id, borough, zone, service_zone``, values unchanged."""
    return zones.select(F.col("LocationID").cast("int").alias("location_id"),
                        F.col("Borough").alias("borough"), F.col("Zone").alias("zone"),
                        F.col("service_zone"))


def fact_trips(enriched: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """The 27-column trip fact: enriched trips with zone names and duration in minutes.

    Pickup and dropoff zones are two left joins against the broadcast zone
    dimension, so no trip is dropped.
    """
    out = lookup_roles(enriched, zones_dim, "location_id", {
        "pu": ("pickup_location_id", {"borough": "pickup_borough", "zone": "pickup_zone"}),
        "do": ("dropoff_location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"}),
    }, how="left")
    out = out.withColumn("trip_duration_minutes", minute_boundaries("pickup_datetime", "dropoff_datetime"))
    return out.select(*FACT, *beyond(enriched, ENRICHED))


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Distinct vendors of the fact with their names (NULL for unnamed codes)."""
    return fact.select("vendor_id").distinct().withColumn("vendor_name", map_codes("vendor_id", VENDOR_NAMES))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone ('Unknown Zone' for NULL), month and service: money sums, trips, averages.

    Sums are exact (summed as whole thousandths); averages divide the exact
    sum by the count of non-NULL values.
    """
    keyed = fact.withColumns({"pickup_zone": fill_default("pickup_zone", "Unknown Zone"),
                              "revenue_month": month_start("pickup_datetime")})
    sums = [exact_sum(c).alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}") for c in MONEY_COLUMNS]
    return keyed.groupBy(*MART_KEY).agg(
        *sums,
        F.count(F.lit(1)).alias("total_monthly_trips"),
        (F.sum("passenger_count").cast("double") / F.count("passenger_count")).alias("avg_monthly_passenger_count"),
        (exact_sum("trip_distance").cast("double") / F.count("trip_distance")).alias("avg_monthly_trip_distance"),
    )


def best_zone_in_year(mart: DataFrame, service: str, year: int) -> DataFrame:
    """Zone with the most revenue for one service in one year (ties: smallest zone)."""
    rows = mart.filter((F.col("service_type") == service) & (F.year("revenue_month") == year))
    totals = rows.groupBy("pickup_zone").agg(
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("total_revenue"))
    return totals.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()).limit(1)


def trips_in_month(mart: DataFrame, service: str, month: str) -> DataFrame:
    """Total trips of one service in one month (``yyyy-MM``); NULL when nothing matches."""
    month_date = F.lit(f"{month}-01").cast("date")
    return (mart.filter((F.col("service_type") == service) & (F.col("revenue_month") == month_date))
            .agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips")))


def with_pickup_month(df: DataFrame) -> DataFrame:
    """Add the fact's storage partition, the pickup month as ``yyyy-MM`` text."""
    return df.withColumn("pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
