"""JSON feeds: product catalogues and a paged ride API.

Bodies are parsed on executors with ``from_json``; records are exploded with
their position, so every array element becomes exactly one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tripflow.functions.columns import date_in_zone, parse_iso_with_offset
from tripflow.operators.relational import snake_case
from tripflow.schemas import schema
from tripflow.sources.paged import take_pages_until_empty

DEFAULT_PRODUCT_FIELDS = ("brand", "price")
ABSENT = "N/A"

# Product objects read as text-valued maps: a present key with JSON null maps
# to NULL, an absent key is missing, and scalars keep their JSON text.
_PRODUCTS = StructType([StructField("products", ArrayType(MapType(StringType(), StringType())))])

# Fields of a ride record of the paged API, in record order, with their types.
RIDE_FIELDS = [
    ("vendor_name", "string"), ("Trip_Pickup_DateTime", "string"), ("Trip_Dropoff_DateTime", "string"),
    ("Passenger_Count", "bigint"), ("Trip_Distance", "double"), ("Start_Lon", "double"),
    ("Start_Lat", "double"), ("Rate_Code", "string"), ("store_and_forward", "string"),
    ("End_Lon", "double"), ("End_Lat", "double"), ("Payment_Type", "string"), ("Fare_Amt", "double"),
    ("surcharge", "double"), ("mta_tax", "double"), ("Tip_Amt", "double"), ("Tolls_Amt", "double"),
    ("Total_Amt", "double"),
]
_TIME_FIELDS = {"Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"}


# The parts of a JSON text: strings, numbers, and what stands between them.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[\s,\]}]|$)"
# Begins a string that was a number; a private character, so it is in no feed.
_MARK = "\ue000"


def numbers_as_text(body: Column) -> Column:
    """A JSON text whose numbers are marked strings, since the parser would write numbers anew (2.50 as 2.5)."""
    parts = F.regexp_extract_all(body, F.lit(rf'{_STRING}|{_NUMBER}|[^"0-9-]++|[\s\S]'), F.lit(0))
    return F.array_join(F.transform(parts, lambda part: F.when(part.rlike(f"^{_NUMBER}"), F.concat(F.lit(f'"{_MARK}'), part, F.lit('"')))
                                    .otherwise(part)), "")


def products(feeds: DataFrame) -> DataFrame:
    """One row per product object: ``feed_id``, ``product`` (a map of field to JSON text, numbers as written).

    A body that is no JSON fails the job, so that no product is lost unnoticed.
    """
    parsed = feeds.select("feed_id", F.from_json(numbers_as_text(F.col("body")), _PRODUCTS, {"mode": "FAILFAST"}).alias("doc"))

    def written(value: Column) -> Column:
        return F.replace(F.regexp_replace(value, f'"{_MARK}([^"]*)"', "$1"), F.lit(_MARK), F.lit(""))

    return parsed.select("feed_id", F.explode("doc.products").alias("product")).withColumn(
        "product", F.transform_values("product", lambda _, value: written(value)))


def project_fields(items: DataFrame, fields: Sequence[str] = DEFAULT_PRODUCT_FIELDS,
                   default: str = ABSENT) -> DataFrame:
    """``feed_id``, ``product_id`` and one text column per field; an absent field gives ``default``."""
    m = F.col("product")
    return items.select(
        "feed_id", m["id"].cast("bigint").alias("product_id"),
        *[F.when(F.map_contains_key(m, f), m[f]).otherwise(F.lit(default)).alias(f) for f in fields])


def avg_price_by_brand(projection: DataFrame, scale: int = 2) -> DataFrame:
    """Mean numeric price per exact brand value, half away from zero, highest first.

    Prices that are not decimal numbers ('N/A', NULL, other text) are left
    out; a brand whose prices are all left out averages to NULL.
    """
    numeric = F.when(F.col("price").rlike(r"^\s*-?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"),
                     F.trim(F.col("price")).cast("decimal(24,8)"))
    return (projection.groupBy("brand").agg(F.avg(numeric).alias("_avg"))
            .select("brand", F.round(F.col("_avg"), scale).cast("double").alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_first()))


def ride_record_schema() -> StructType:
    return schema(", ".join(f"{name} {'string' if name in _TIME_FIELDS else typ}" for name, typ in RIDE_FIELDS))


def flatten_rides(pages: DataFrame) -> DataFrame:
    """Records of the pages taken (up to the first empty or missing page), one row each.

    Columns: ``page``, ``record_no`` (1-based) and the record fields in lower
    snake case, times as UTC instants honouring their offsets.
    """
    taken = take_pages_until_empty(pages)
    records = taken.select("page", F.posexplode(F.from_json("body", ArrayType(ride_record_schema())))
                           .alias("pos", "r"))
    cols = [F.col("page"), (F.col("pos") + 1).cast("int").alias("record_no")]
    for name, _ in RIDE_FIELDS:
        c = F.col(f"r.{name}")
        cols.append((parse_iso_with_offset(c) if name in _TIME_FIELDS else c).alias(snake_case(name)))
    return records.select(*cols)


def drop_all_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns that are NULL in every row (one aggregate pass decides)."""
    candidates = [c for c in df.columns if c not in keep]
    counts = df.agg(*[F.count(c).alias(c) for c in candidates]).collect()[0].asDict()
    return df.drop(*[c for c, n in counts.items() if n == 0])


def page_report(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Per page before the first empty one: requests made for it, its rides and their total amount."""
    taken = take_pages_until_empty(requests.filter(F.col("body").isNotNull())).select("page")
    made = requests.groupBy("page").agg(F.count(F.lit(1)).alias("requests"))
    found = rides.groupBy("page").agg(F.count(F.lit(1)).alias("records"), F.sum("total_amt").alias("total_amt"))
    return taken.join(made, "page").join(found, "page", "left").select(
        "page", "requests", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "total_amt")


def rides_date_range(rides: DataFrame) -> DataFrame:
    """First and last UTC pickup dates."""
    day = date_in_zone("trip_pickup_date_time", "UTC")
    return rides.agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"))


def payment_share(rides: DataFrame, label: str = "Credit", scale: int = 2) -> DataFrame:
    """Percentage of rides whose payment type equals ``label`` exactly; NULL when there are none."""
    out = rides.agg(F.count_if(F.col("payment_type") == label).alias("m"), F.count(F.lit(1)).alias("n"))
    pct = F.when(F.col("n") > 0, F.round(F.col("m").cast("decimal(38,10)") * 100 / F.col("n"), scale))
    return out.select(pct.cast("double").alias("credit_card_pct"))


def total_tips(rides: DataFrame, scale: int = 2) -> DataFrame:
    """Sum of tips, exact, rounded half away from zero."""
    return rides.agg(F.round(F.sum(F.col("tip_amt").cast("decimal(20,6)")), scale).cast("double")
                     .alias("total_tips"))
