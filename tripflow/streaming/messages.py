"""Ride messages: encoding trips as JSON messages and decoding them strictly.

Two topics carry rides. 'green-trips' messages hold ISO wall-clock times and
eight fields; 'rides' messages hold five fields with the pickup time in epoch
milliseconds. Decoding validates every field's JSON type: a message is valid
only if each present, non-null field has the declared type, required fields
are present, and times have the declared form. Everything else (broken JSON,
misspelled keys, quoted numbers) goes to quarantine. All of it is column
expressions, so it runs the same on a batch and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tripflow.functions.columns import (epoch_millis_to_instant, format_iso, parse_iso_instant,
                                        round_to_int, wall_clock_to_epoch_millis)
from tripflow.schemas import schema

GREEN_TOPIC = "green-trips"
YELLOW_TOPIC = "rides"

# Field types of each topic's messages (JSON integers as bigint, times as text or epoch ms).
GREEN_FIELDS = {
    "lpep_pickup_datetime": "string", "lpep_dropoff_datetime": "string", "PULocationID": "bigint",
    "DOLocationID": "bigint", "passenger_count": "bigint", "trip_distance": "double",
    "tip_amount": "double", "total_amount": "double",
}
YELLOW_FIELDS = {
    "PULocationID": "bigint", "DOLocationID": "bigint", "trip_distance": "double",
    "total_amount": "double", "tpep_pickup_datetime": "bigint",
}
REQUIRED = {GREEN_TOPIC: ("PULocationID", "lpep_pickup_datetime"),
            YELLOW_TOPIC: ("PULocationID", "tpep_pickup_datetime")}
ISO_FIELDS = ("lpep_pickup_datetime", "lpep_dropoff_datetime")
# Integer fields decoded to 32-bit ids and counts; a larger value does not fit the schema.
INT_FIELDS = ("PULocationID", "DOLocationID", "passenger_count")

DECODED = ["msg_offset", "topic", "event_time", "dropoff_time", "pu_location_id", "do_location_id",
           "passenger_count", "trip_distance", "tip_amount", "total_amount"]

_ALL_FIELDS = {**GREEN_FIELDS, **YELLOW_FIELDS}
_TYPED = schema(", ".join(f"{k} {v}" for k, v in _ALL_FIELDS.items()))
_RAW = MapType(StringType(), StringType())


def _field_ok(raw: Column, typed: Column, name: str, kind: str) -> Column:
    """Absent, JSON null, or present with the declared JSON type."""
    present = F.map_contains_key(raw, name) & raw[name].isNotNull()
    value = typed[name]
    if kind == "string" and name in ISO_FIELDS:
        good = value.isNotNull() & parse_iso_instant(value).isNotNull()
    elif kind == "double":
        good = value.isNotNull() & ~F.isnan(value)
    elif kind == "bigint" and name in INT_FIELDS:
        good = value.isNotNull() & value.try_cast("int").isNotNull()
    else:
        good = value.isNotNull()
    return ~present | good


def _topic_ok(raw: Column, typed: Column, topic: str, fields: dict[str, str]) -> Column:
    ok = raw.isNotNull()
    for name in REQUIRED[topic]:
        ok = ok & F.map_contains_key(raw, name) & raw[name].isNotNull()
    for name, kind in fields.items():
        ok = ok & _field_ok(raw, typed, name, kind)
    return ok


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode(messages: DataFrame) -> DataFrame:
    """Typed ride columns plus ``is_valid`` (and the raw ``value``) for every message."""
    raw = F.from_json(F.col("value"), _RAW, _STRICT)
    typed = F.from_json(F.col("value"), _TYPED, _STRICT)
    # As the only member of a list, a message with anything after its object is no longer JSON.
    alone = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<map<string,string>>", _STRICT)) == 1
    parsed = messages.select("msg_offset", "topic", "msg_timestamp", "value",
                             raw.alias("_raw"), typed.alias("_typed"), alone.alias("_alone"))
    r, t = F.col("_raw"), F.col("_typed")
    is_green, is_yellow = F.col("topic") == GREEN_TOPIC, F.col("topic") == YELLOW_TOPIC
    valid = ((is_green & _topic_ok(r, t, GREEN_TOPIC, GREEN_FIELDS))
             | (is_yellow & _topic_ok(r, t, YELLOW_TOPIC, YELLOW_FIELDS)))
    return parsed.select(
        "msg_offset", "topic", "msg_timestamp", "value",
        F.coalesce(valid & F.col("_alone"), F.lit(False)).alias("is_valid"),
        F.when(is_green, parse_iso_instant(t["lpep_pickup_datetime"]))
         .otherwise(epoch_millis_to_instant(t["tpep_pickup_datetime"])).alias("event_time"),
        F.when(is_green, parse_iso_instant(t["lpep_dropoff_datetime"])).alias("dropoff_time"),
        t["PULocationID"].try_cast("int").alias("pu_location_id"),
        t["DOLocationID"].try_cast("int").alias("do_location_id"),
        F.when(is_green, t["passenger_count"].try_cast("int")).alias("passenger_count"),
        t["trip_distance"].alias("trip_distance"),
        F.when(is_green, t["tip_amount"]).alias("tip_amount"),
        t["total_amount"].alias("total_amount"),
    )


def valid_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Decoded valid messages (re-sent copies included), optionally of one topic."""
    out = decode(messages).filter(F.col("is_valid"))
    if topic:
        out = out.filter(F.col("topic") == topic)
    return out.select(*DECODED)


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages that do not match their topic's schema, with offset and raw value."""
    return decode(messages).filter(~F.col("is_valid")).select("msg_offset", "topic", "msg_timestamp", "value")


def encode_green(trips: DataFrame) -> DataFrame:
    """Green trips as 'green-trips' messages (rows missing a required field are not encoded).

    Times become ``yyyy-MM-ddTHH:mm:ss`` text, zones and passenger count
    integers (a NULL passenger count is 0, fractions round half away from zero).
    """
    required = ["PULocationID", "DOLocationID", "trip_distance", "total_amount",
                "lpep_pickup_datetime", "lpep_dropoff_datetime"]
    ok = trips.dropna(subset=required)
    payload = F.struct(
        format_iso("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        format_iso("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("bigint").alias("PULocationID"),
        F.col("DOLocationID").cast("bigint").alias("DOLocationID"),
        F.coalesce(round_to_int("passenger_count", to="bigint"), F.lit(0).cast("bigint")).alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("total_amount").cast("double").alias("total_amount"))
    return ok.select(F.lit(GREEN_TOPIC).alias("topic"),
                     F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def encode_yellow(trips: DataFrame) -> DataFrame:
    """Yellow trips as 'rides' messages; the pickup wall time is read as UTC epoch milliseconds."""
    required = ["PULocationID", "DOLocationID", "trip_distance", "total_amount"]
    ok = trips.dropna(subset=required)
    payload = F.struct(
        F.col("PULocationID").cast("bigint").alias("PULocationID"),
        F.col("DOLocationID").cast("bigint").alias("DOLocationID"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"),
        wall_clock_to_epoch_millis("tpep_pickup_datetime").alias("tpep_pickup_datetime"))
    return ok.select(F.lit(YELLOW_TOPIC).alias("topic"),
                     F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))
