"""Message topics read as tables or streams.

A topic row carries ``msg_offset, topic, msg_partition, msg_timestamp, value``,
the shape Spark's Kafka source produces. Offline, a topic is a folder (or a
single file) of such rows in Parquet; on a cluster the same readers take a
Kafka bootstrap address instead.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

TOPIC_SCHEMA = StructType([
    StructField("msg_offset", LongType()),
    StructField("topic", StringType()),
    StructField("msg_partition", IntegerType()),
    StructField("msg_timestamp", TimestampType()),
    StructField("value", StringType()),
])


def kafka_options(bootstrap: str, topics: str, start: str | dt.datetime = "earliest") -> dict[str, str]:
    """Options for Spark's Kafka source, from the earliest/latest offset or a broker time."""
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": topics}
    if isinstance(start, dt.datetime):
        opts["startingTimestamp"] = str(int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
    else:
        opts["startingOffsets"] = start
    return opts


def read_kafka(spark: SparkSession, bootstrap: str, topics: str, stream: bool = False,
               start: str | dt.datetime = "earliest") -> DataFrame:
    """Read Kafka topics into the topic row shape (offset, topic, partition, broker time, text value)."""
    reader = (spark.readStream if stream else spark.read).format("kafka")
    raw = reader.options(**kafka_options(bootstrap, topics, start)).load()
    return raw.select(F.col("offset").alias("msg_offset"), "topic", F.col("partition").alias("msg_partition"),
                      F.col("timestamp").alias("msg_timestamp"), F.col("value").cast("string").alias("value"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever storage it lies."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not files.exists(place) or files.getFileStatus(place).isDirectory()


def read_topic(spark: SparkSession, path: str, stream: bool = False,
               start: str | dt.datetime = "earliest",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic folder (or one Parquet file) as a batch or a stream.

    ``start`` is ``"earliest"`` or a broker time: messages stamped before it
    are not read, whatever their event time. ``kafka://host:port/topic1,topic2``
    reads the same rows from Kafka.
    """
    if path.startswith("kafka://"):
        bootstrap, _, topics = path.removeprefix("kafka://").partition("/")
        return read_kafka(spark, bootstrap, topics, stream, start)
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(TOPIC_SCHEMA)
    if max_files_per_trigger and stream:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if stream and not _is_folder(spark, path):
        folder, name = os.path.split(path)
        df = reader.option("pathGlobFilter", name).parquet(folder or ".")
    else:
        df = reader.parquet(path)
    if isinstance(start, dt.datetime):
        if start.tzinfo is None:
            start = start.replace(tzinfo=dt.timezone.utc)
        df = df.filter(F.col("msg_timestamp") >= F.lit(start))
    return df
