"""Analytical questions over raw trips and zones.

Each answer is a small aggregate or a top-k: filters reach the Parquet scan,
zone lookups are broadcast after a size check, and top-k runs per partition
before a single merge, so no step gathers the trips themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import calendar_date, duration_hours, wall_clock
from tripflow.operators.relational import sized_broadcast


def in_files(trips: DataFrame, files: Sequence[str], file_col: str = "source_file") -> DataFrame:
    """Rows that arrived in one of the named monthly files."""
    return trips.filter(F.col(file_col).isin(list(files)))


def short_trip_count(trips: DataFrame, time_col: str, start: str, end: str, max_miles: float = 1.0) -> DataFrame:
    """Trips picked up in ``[start, end)`` with distance at most ``max_miles``."""
    t = F.col(time_col)
    return (trips.filter((t >= wall_clock(start)) & (t < wall_clock(end))
                         & (F.col("trip_distance") <= max_miles))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def longest_trip_day(trips: DataFrame, time_col: str, below_miles: float = 100.0) -> DataFrame:
    """Pickup day and distance of the longest trip under the cap (earliest day on ties)."""
    return (trips.filter(F.col("trip_distance") < below_miles)
            .select(calendar_date(time_col).alias("pickup_day"), "trip_distance")
            .orderBy(F.col("trip_distance").desc(), F.col("pickup_day").asc_nulls_last())
            .limit(1))


def _zone_lookup(zones: DataFrame, id_col: str = "_zone_id", name_col: str = "zone") -> DataFrame:
    return sized_broadcast(zones.select(F.col("LocationID").alias(id_col), F.col("Zone").alias(name_col)))


def top_zone_on_day(trips: DataFrame, zones: DataFrame, time_col: str, day: str) -> DataFrame:
    """Pickup zone name with the largest total amount on one day (ties: smallest name)."""
    t = F.col(time_col)
    start = wall_clock(f"{day} 00:00:00")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    day_trips = trips.filter((t >= start) & (t < end))
    joined = day_trips.join(_zone_lookup(zones), F.col("PULocationID") == F.col("_zone_id"), "inner")
    return (joined.groupBy("zone").agg(F.sum("total_amount").alias("total_amount"))
            .orderBy(F.col("total_amount").desc(), F.col("zone").asc_nulls_last()).limit(1))


def top_tip_dropoff(trips: DataFrame, zones: DataFrame, pickup_location_id: int) -> DataFrame:
    """Dropoff zone with the single largest tip from the pickup zone named like ``pickup_location_id``'s zone.

    The pickup zone is matched by name, so every id sharing that name counts.
    """
    zone_name = zones.filter(F.col("LocationID") == pickup_location_id).select(F.col("Zone").alias("_pz"))
    pickup_ids = (zones.join(sized_broadcast(zone_name), F.col("Zone") == F.col("_pz"), "inner")
                  .select(F.col("LocationID").alias("_pu_id")))
    from_zone = trips.join(sized_broadcast(pickup_ids), F.col("PULocationID") == F.col("_pu_id"), "left_semi")
    joined = from_zone.join(_zone_lookup(zones), F.col("DOLocationID") == F.col("_zone_id"), "inner")
    return (joined.groupBy("zone").agg(F.max("tip_amount").alias("largest_tip"))
            .orderBy(F.col("largest_tip").desc_nulls_last(), F.col("zone").asc_nulls_last()).limit(1))


def count_where(trips: DataFrame, predicate: F.Column, alias: str) -> DataFrame:
    """Rows satisfying ``predicate``."""
    return trips.agg(F.count_if(predicate).alias(alias))


def distinct_values(trips: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column``."""
    return trips.agg(F.count_distinct(column).alias(alias))


def trips_on_day(trips: DataFrame, time_col: str, day: str) -> DataFrame:
    """Trips that started on one calendar day."""
    t = F.col(time_col)
    start = wall_clock(f"{day} 00:00:00")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return trips.agg(F.count_if((t >= start) & (t < end)).alias("trip_count"))


def longest_trip_hours(trips: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Largest duration in hours, rounded half up to 2 places; NULL times skipped."""
    return trips.agg(F.max(duration_hours(start_col, end_col)).alias("max_hours"))


def rarest_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` zone names with the fewest pickups (zones without pickups are absent).

    Ties go to the smaller name, NULL name first.
    """
    joined = trips.join(_zone_lookup(zones), F.col("PULocationID") == F.col("_zone_id"), "inner")
    return (joined.groupBy("zone").agg(F.count(F.lit(1)).alias("pickups"))
            .orderBy(F.col("pickups").asc(), F.col("zone").asc_nulls_first()).limit(k))


def vendors_between(trips: DataFrame, time_col: str, start: str, end: str,
                    partition_col: str | None = None) -> DataFrame:
    """Distinct vendors in the closed range ``[start, end]`` (NULL vendor is a value).

    On a day-partitioned table, ``partition_col`` adds the day range so only
    those partitions are read.
    """
    t = F.col(time_col)
    lo, hi = wall_clock(start), wall_clock(end)
    cond = (t >= lo) & (t <= hi)
    if partition_col:
        cond = cond & (F.col(partition_col) >= lo.cast("date")) & (F.col(partition_col) <= hi.cast("date"))
    return trips.filter(cond).select("VendorID").distinct()
