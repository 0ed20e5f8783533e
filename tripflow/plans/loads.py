"""Monthly trip-file loads: typed batches, row hashes, insert-only merges and backfills.

A monthly file is the set of trip rows tagged with the file they arrived in
(``source_file``). Loading tags each row with a hash of seven identifying
fields and the file name, then appends only rows whose hash the target does
not hold yet, into a table partitioned by pickup day.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripflow.functions.columns import calendar_date, row_hash
from tripflow.operators.relational import sized_broadcast
from tripflow.schemas import schema
from tripflow.sinks.writers import keep_readable, table_exists, write_append
from tripflow.sources.files import monthly_file_names, months_between, read_csv_typed

log = logging.getLogger(__name__)

# Declared column types of the monthly files, in file order.
YELLOW_SCHEMA = schema(
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double")

GREEN_SCHEMA = schema(
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type double, trip_type double, congestion_surcharge double")

SCHEMAS = {"yellow": YELLOW_SCHEMA, "green": GREEN_SCHEMA}
TIME_PREFIX = {"yellow": "tpep", "green": "lpep"}
PICKUP_DAY = "pickup_date"


def file_schema(service: str, file_col: str = "source_file") -> StructType:
    """A new schema: the service's declared columns plus the file-name column rows arrive with."""
    return StructType([*SCHEMAS[service].fields, StructField(file_col, StringType())])


def declared(df: DataFrame, schema: StructType) -> DataFrame:
    """Project onto the declared columns and types (a failing cast fails the job)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def hash_columns(service: str) -> list[str]:
    """The seven fields identifying a trip row for the monthly loader."""
    p = TIME_PREFIX[service]
    return ["VendorID", f"{p}_pickup_datetime", f"{p}_dropoff_datetime", "PULocationID", "DOLocationID",
            "fare_amount", "trip_distance"]


def tag_rows(batch: DataFrame, service: str, file_col: str = "source_file") -> DataFrame:
    """``unique_row_id`` and ``filename`` first, then the declared source columns."""
    schema = SCHEMAS[service]
    key = row_hash([F.col(c).cast(schema[c].dataType) for c in hash_columns(service)])
    return batch.select(key.alias("unique_row_id"), F.col(file_col).alias("filename"),
                        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def month_batch(trips: DataFrame, service: str, month: str, file_col: str = "source_file") -> DataFrame:
    """All rows of one month's file, whatever their pickup date."""
    return trips.filter(F.col(file_col) == f"{service}_tripdata_{month}.csv")


def with_pickup_day(tagged: DataFrame, service: str) -> DataFrame:
    return tagged.withColumn(PICKUP_DAY, calendar_date(f"{TIME_PREFIX[service]}_pickup_datetime"))


def insert_new_rows(tagged: DataFrame, target: str, service: str) -> None:
    """Append rows whose ``unique_row_id`` the target lacks, partitioned by pickup day.

    Equal hashes imply equal pickup times, so only the target's partitions
    for the batch's days, and the one without a day, are scanned (dynamic
    partition pruning on the semi join). Repeats inside the batch are all inserted.
    """
    batch = with_pickup_day(tagged, service)
    spark = tagged.sparkSession
    if table_exists(spark, target):
        days = batch.select(PICKUP_DAY).distinct()
        stored = spark.read.parquet(target).select("unique_row_id", PICKUP_DAY)
        existing = stored.join(days, PICKUP_DAY, "left_semi").unionByName(stored.filter(F.col(PICKUP_DAY).isNull()))
        batch = batch.join(existing.select("unique_row_id"), "unique_row_id", "left_anti")
    write_append(batch, target, [PICKUP_DAY])
    keep_readable(batch, target, PICKUP_DAY)


def load_month(trips: DataFrame, service: str, month: str, target: str) -> None:
    """Load one month's file into ``target`` with an insert-only merge on the row hash."""
    insert_new_rows(tag_rows(month_batch(trips, service, month), service), target, service)


def first_file_rows(tagged: DataFrame, file_order_col: str = "_file_month") -> DataFrame:
    """Rows from the earliest file holding each ``unique_row_id`` (all of that file's repeats).

    Only ids that occur in several files need comparing. They are few, so their
    list is broadcast and the rows stay where they are; a long list is joined by
    id. An id repeated millions of times is combined map-side either way.
    """
    months = tagged.groupBy("unique_row_id").agg(F.min(file_order_col).alias("_first_month"), F.max(file_order_col).alias("_last_month"))
    repeated = months.filter(F.col("_first_month") < F.col("_last_month")).drop("_last_month")
    return (tagged.join(sized_broadcast(repeated), "unique_row_id", "left")
            .filter(F.col("_first_month").isNull() | (F.col(file_order_col) == F.col("_first_month")))
            .drop("_first_month"))


def backfill(trips: DataFrame, service: str, start_month: str, end_month: str, target: str,
             file_col: str = "source_file") -> None:
    """Load every month from ``start_month`` to ``end_month`` in one job.

    Same result as loading the months in order: a row is kept when no earlier
    file of the range held its hash. Missing months are skipped with a warning.
    """
    months = months_between(start_month, end_month)
    names = monthly_file_names(service, months)
    batch = trips.filter(F.col(file_col).isin(names))
    present = {r[0] for r in batch.select(file_col).distinct().collect()}
    for name in names:
        if name not in present:
            log.warning("monthly file %s is missing; skipped", name)
    tagged = tag_rows(batch, service).withColumn(
        "_file_month", F.regexp_extract(F.col("filename"), r"(\d{4}-\d{2})\.csv$", 1))
    kept = first_file_rows(tagged).drop("_file_month")
    insert_new_rows(kept, target, service)


# ---------------------------------------------------------------- warehouse loads from the CSV files themselves

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"]

# Declared types of the warehouse's green table, in the order of the files' columns: codes stay text, money is exact.
GREEN_WAREHOUSE_SCHEMA = schema(
    "VendorID string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "RatecodeID string, PULocationID string, DOLocationID string, passenger_count bigint, trip_distance decimal(38,9), "
    + "".join(f"{c} decimal(38,9), " for c in _AMOUNTS) + "payment_type bigint, trip_type string, congestion_surcharge decimal(38,9)")


def load_csv_files(spark: SparkSession, files: Sequence[str], target: str, schema: StructType = GREEN_WAREHOUSE_SCHEMA,
                   service: str = "green") -> None:
    """Load monthly CSV files into a table partitioned by pickup day, with the same result as one after the other.

    Files are named ``{service}_tripdata_{yyyy-MM}.csv``; fields beyond the
    schema are ignored, and a value that does not fit its type fails the load.
    Rows get a binary hash of vendor, times and zones. A row is inserted unless
    an earlier file, or the table, holds its hash, so loading again adds nothing.
    """
    rows = read_csv_typed(spark, files, schema, ignore_extra=True, file_name="filename").withColumn(
        "filename", F.regexp_extract("filename", rf"{service}_tripdata_\d{{4}}-\d{{2}}\.csv", 0))
    key = row_hash(["VendorID", f"{TIME_PREFIX[service]}_pickup_datetime", f"{TIME_PREFIX[service]}_dropoff_datetime",
                    "PULocationID", "DOLocationID"], binary=True)
    insert_new_rows(first_file_rows(rows.select(key.alias("unique_row_id"), "*"), "filename"), target, service)


def loaded_columns(service: str) -> list[str]:
    return ["unique_row_id", "filename", *[f.name for f in SCHEMAS[service].fields]]


def landed_files(spark, landing: str) -> DataFrame:
    """File names already landed (partition values of the landing table)."""
    if not table_exists(spark, landing):
        return spark.createDataFrame([], "source_file string")
    return spark.read.parquet(landing).select("source_file").distinct()


def land_files(trips: DataFrame, landing: str, file_col: str = "source_file") -> None:
    """Write each file's rows as Parquet under the landing folder, once.

    Files already landed are skipped, so a rerun writes nothing.
    """
    spark = trips.sparkSession
    new = trips.join(landed_files(spark, landing).withColumnRenamed("source_file", file_col),
                     file_col, "left_anti")
    write_append(new, landing, [file_col])


def files_report(raw: DataFrame, service: str, file_col: str = "source_file") -> DataFrame:
    """Rows per file of a raw table."""
    return raw.groupBy(F.col(file_col).alias("filename")).agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit(service).alias("service"), "filename", "row_count")

