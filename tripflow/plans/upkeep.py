"""Keeping the trip fact whole: trips that monthly runs skip, figures that late files change, an account of every
raw row; and what the fact tells about travel times and busy taxis."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.functions.columns import month_start, to_decimal
from tripflow.operators.relational import sized_broadcast
from tripflow.plans.warehouse import TRIP_KEY, UNIONED, kept_order

FILE_MONTH = "file_month"


def file_month(file_col: str = "source_file") -> Column:
    """First day of the month in a monthly file's name."""
    return F.to_date(F.regexp_extract(file_col, r"(\d{4}-\d{2})", 1), "yyyy-MM")


# ---------------------------------------------------------------- late trips

def high_waters(trips: DataFrame) -> DataFrame:
    """For each file month, the latest pickup in all earlier files: ``arrival_month`` and ``high_water``.

    A monthly run takes every trip picked up after the fact's latest one, so the
    latest pickup among the files read so far is the fact's, whatever it skipped.
    """
    months = trips.groupBy(F.col(FILE_MONTH).alias("arrival_month")).agg(F.max("pickup_datetime").alias("latest"))
    earlier = Window.orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, -1)
    return months.select("arrival_month", F.max("latest").over(earlier).alias("high_water"))


def arrivals(trips: DataFrame) -> DataFrame:
    """The trip key, the earliest file month that holds the trip, and the high water before that month's run."""
    first = trips.groupBy(*TRIP_KEY).agg(F.min(FILE_MONTH).alias("arrival_month"))
    return first.join(sized_broadcast(high_waters(trips)), "arrival_month")


def same_trip(left: str, right: str) -> Column:
    """Whether rows of two aliased tables are of one trip; NULL equals NULL."""
    return reduce(and_, [F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in TRIP_KEY])


def with_trips(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """The rows whose trip is in ``trips``."""
    return rows.alias("l").join(sized_broadcast(trips.select(*TRIP_KEY)).alias("r"), same_trip("l", "r"), "left_semi")


def without_trips(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """The rows whose trip is not in ``trips``."""
    return rows.alias("l").join(trips.select(*TRIP_KEY).alias("r"), same_trip("l", "r"), "left_anti")


def loaded_in_time(trips: DataFrame) -> DataFrame:
    """The raw rows that monthly incremental runs load, one run for each file month in order, without the month.

    A trip is loaded by the run of its first file or by none, since the high
    water only rises. So all runs are worked out at once.
    """
    first = F.min(FILE_MONTH).over(Window.partitionBy(*TRIP_KEY))
    marked = trips.withColumn("_first", first).filter(F.col(FILE_MONTH) == F.col("_first")).drop("_first")
    marks = sized_broadcast(high_waters(trips))
    return (marked.join(marks, F.col(FILE_MONTH) == F.col("arrival_month"))
            .filter(F.col("high_water").isNull() | (F.col("pickup_datetime") > F.col("high_water")))
            .drop("arrival_month", "high_water", FILE_MONTH))


# ---------------------------------------------------------------- restated months

def restatements(trips: DataFrame) -> DataFrame:
    """How each monthly file changes the trips and revenue of earlier months.

    ``trips`` are staged rows of both services with their file month. A file can
    add trips, and it can replace the row that the fact keeps of a trip. Each
    trip is first reduced to its best row in each file, so that one repeated
    without end costs one row a file; the row kept so far is then a running
    minimum over the files, and all versions of the fact are worked out at once.
    """
    row = F.struct(*[part for c in kept_order(UNIONED) for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    so_far = Window.partitionBy(*TRIP_KEY).orderBy(FILE_MONTH)
    amount = F.coalesce("kept.total_amount", F.lit(0))
    versions = trips.groupBy(*TRIP_KEY, FILE_MONTH).agg(F.min(row).alias("row")).withColumn("kept", F.min("row").over(so_far))
    changes = versions.select(
        FILE_MONTH, "service_type", month_start("pickup_datetime").alias("revenue_month"),
        F.when(F.row_number().over(so_far) == 1, 1).otherwise(0).alias("trips"),
        ((amount - F.coalesce(F.lag(amount).over(so_far), F.lit(0))) * 1000).cast("bigint").alias("revenue"))
    months = changes.groupBy(FILE_MONTH, "service_type", "revenue_month").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    reported = Window.partitionBy("service_type", "revenue_month").orderBy(FILE_MONTH)

    def money(thousandths: Column) -> Column:
        return (thousandths.cast("decimal(38,0)") / 1000).cast("decimal(38,3)")

    all_trips, all_revenue = F.sum("trips").over(reported), F.sum("revenue").over(reported)
    return months.select(
        FILE_MONTH, "service_type", "revenue_month", (all_trips - F.col("trips")).alias("trips_before"), all_trips.alias("trips_after"),
        money(all_revenue - F.col("revenue")).alias("revenue_before"), money(all_revenue).alias("revenue_after")).filter(
        (F.col("revenue_month") < F.col(FILE_MONTH)) & (
            (F.col("trips_before") != F.col("trips_after")) | (F.col("revenue_before") != F.col("revenue_after"))))


# ---------------------------------------------------------------- accounting

def _raw_rows(raw: DataFrame, service: str, prefix: str) -> DataFrame:
    return raw.select(F.col("VendorID").cast("int").alias("vendor_id"), F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
                      F.col("PULocationID").cast("int").alias("pickup_location_id"), F.lit(service).alias("service_type"),
                      to_decimal("total_amount").alias("total_amount"))


def reconcile(green: DataFrame, yellow: DataFrame, fact: DataFrame) -> DataFrame:
    """Where every raw row went, per service and pickup month; ``balanced`` if no trip is missing or extra.

    Raw and fact rows meet by trip key in one aggregate, which is combined before
    the shuffle, so a trip repeated without end costs one row a task. Amounts are
    summed exactly, in thousandths.
    """
    thousandths = (F.col("total_amount") * 1000).cast("bigint")
    raw = _raw_rows(green, "Green", "lpep").unionByName(_raw_rows(yellow, "Yellow", "tpep"))
    rows = raw.select(*TRIP_KEY, F.lit(1).alias("raw"), F.lit(0).alias("stored"), thousandths.alias("raw_sum"), F.lit(0).alias("fact_sum")).unionByName(
        fact.select(*TRIP_KEY, F.lit(0).alias("raw"), F.lit(1).alias("stored"), F.lit(0).alias("raw_sum"), thousandths.alias("fact_sum")))
    trips = rows.groupBy(*TRIP_KEY).agg(*[F.sum(c).alias(c) for c in ("raw", "stored", "raw_sum", "fact_sum")])
    raw_n, stored, vendor = F.col("raw"), F.col("stored"), F.col("vendor_id").isNotNull()
    is_trip = vendor & (raw_n > 0)

    def amount(column: str) -> Column:
        return (F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,0)") / 1000).cast("decimal(38,3)")

    months = trips.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.sum("raw").alias("raw_rows"),
        F.sum(F.when(vendor, 0).otherwise(raw_n)).alias("no_vendor_rows"),
        F.sum(F.when(is_trip, raw_n - 1).otherwise(0)).alias("duplicate_rows"),
        F.sum("stored").alias("fact_rows"),
        F.count_if(is_trip & (stored == 0)).alias("missing_trips"),
        (F.sum("stored") - F.count_if(is_trip & (stored > 0))).alias("extra_rows"),
        amount("raw_sum").alias("raw_amount"), amount("fact_sum").alias("fact_amount"))
    return months.withColumn("balanced", (F.col("missing_trips") == 0) & (F.col("extra_rows") == 0))


# ---------------------------------------------------------------- travel times

def quantiles_from_counts(counts: DataFrame, keys: list[str], value: str, count: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles per key from how often each value occurs, interpolated between neighbours.

    Quantile q of n values lies at position q * (n - 1) of their ascending order.
    A key costs its different values, not its rows.
    """
    group = Window.partitionBy(*keys)
    placed = counts.withColumns({"_upto": F.sum(count).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
                                 "_n": F.sum(count).over(group)})

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") > place, F.col(value)))

    out = []
    for name, q in quantiles.items():
        place = (F.col("_n") - 1) * q
        share = F.max(place - F.floor(place))
        out.append((at(F.floor(place)) * (1 - share) + at(F.ceil(place)) * share).cast("double").alias(name))
    return placed.groupBy(*keys).agg(F.max("_n").alias("n"), *out)


def zone_pair_travel_times(fact: DataFrame) -> DataFrame:
    """Trips, median and 90th percentile of minutes for every pair of pickup and dropoff zone names.

    Trips without a duration or a zone name, and those that end before they begin, do not count.
    """
    pair = ["pickup_zone", "dropoff_zone"]
    timed = fact.filter((F.col("trip_duration_minutes") >= 0) & F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    counts = timed.groupBy(*pair, "trip_duration_minutes").agg(F.count(F.lit(1)).alias("trips"))
    return quantiles_from_counts(counts, pair, "trip_duration_minutes", "trips", {"median_minutes": 0.5, "p90_minutes": 0.9}) \
        .withColumnRenamed("n", "trips")


# ---------------------------------------------------------------- taxis under way

def occupancy_changes(fact: DataFrame) -> DataFrame:
    """By how much the number of trips under way changes at each instant, per service, and how many begin.

    Every day with a pickup also has its midnight. Trips that end before or when they begin do not count.
    """
    timed = fact.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))

    def moment(at: Column, change: int, begun: int) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(begun).alias("begun"))

    pickup = F.col("pickup_datetime")
    moments = F.array(moment(pickup, 1, 1), moment(F.col("dropoff_datetime"), -1, 0),
                      moment(F.to_date(pickup).cast(fact.schema["pickup_datetime"].dataType), 0, 0))
    return timed.select("service_type", F.inline(moments)).groupBy("service_type", "at").agg(
        F.sum("change").alias("change"), F.sum("begun").alias("begun"))


def peak_trips_under_way(changes: DataFrame) -> DataFrame:
    """The busiest moment of each service and day with pickups, from ``occupancy_changes``.

    Days are first summed up as a whole, which gives the trips that each day
    takes over from the one before; then every day is counted through by itself.
    """
    day = ["service_type", "trip_date"]
    dated = changes.withColumn("trip_date", F.to_date("at"))
    earlier = Window.partitionBy("service_type").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(*day).agg(F.sum("change").alias("net")).select(
        *day, F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    under_way = F.col("carried") + F.sum("change").over(Window.partitionBy(*day).orderBy("at"))
    return dated.join(sized_broadcast(days), day).withColumn("under_way", under_way).groupBy(*day).agg(
        F.sum("begun").alias("trips"), F.max("under_way").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at")).filter("trips > 0")
