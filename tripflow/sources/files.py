"""File readers: Parquet, CSV, JSON, monthly trip files and catalog names."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, paths: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Scan Parquet files or globs; selecting ``columns`` prunes the scan."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str | Sequence[str], infer: bool = True) -> DataFrame:
    """Headered CSV (plain or gzip); types inferred, or every column as text."""
    return spark.read.csv(path, header=True, inferSchema=infer)


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: StructType,
                   ignore_extra: bool = False, file_name: str | None = None) -> DataFrame:
    """Headered CSV mapped by position onto declared types.

    A value that does not fit its type fails the read. With ``ignore_extra``
    trailing fields beyond the schema are dropped: the file is read as text
    and each declared column is cast strictly, so bad values still fail.
    ``file_name`` then names a column for the path each row was read from.
    """
    if not ignore_extra:
        return spark.read.schema(schema).csv(path, header=True, mode="FAILFAST")
    raw = spark.read.csv(path, header=True, inferSchema=False)
    cols = raw.columns[: len(schema.fields)]
    source = [F.col("_metadata.file_path").alias(file_name)] if file_name else []
    return raw.select(*source, *[F.col(c).cast(f.dataType).alias(f.name)
                                 for c, f in zip(cols, schema.fields)])


def read_parquet_by_name(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files whose schemas drift, aligning columns by name.

    Columns missing from a file are NULL there. When types conflict (an int
    column that later became a double), files are grouped by schema, each
    group is scanned once and the groups are unioned with type widening.
    """
    paths = list(paths)
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except Exception:  # incompatible types across files
        log.info("schemas conflict across %d files; reading per schema", len(paths))
    by_schema: dict[str, list[str]] = {}
    for p in paths:
        key = spark.read.parquet(p).schema.json()
        by_schema.setdefault(key, []).append(p)
    frames = [spark.read.parquet(*group) for group in by_schema.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_json_records(spark: SparkSession, path: str | Sequence[str],
                      array_field: str | None = None) -> DataFrame:
    """One row per element of a JSON array, top-level or under ``array_field``."""
    df = spark.read.json(path, multiLine=True)
    if array_field is None:
        return df
    return df.select(F.inline(F.col(array_field)))


def months_between(start: str | dt.date, end: str | dt.date) -> list[str]:
    """Month labels ``yyyy-MM`` from the month of ``start`` to that of ``end``, both included."""
    s = dt.date.fromisoformat(str(start)[:10]) if len(str(start)) > 7 else dt.date.fromisoformat(f"{start}-01")
    e = dt.date.fromisoformat(str(end)[:10]) if len(str(end)) > 7 else dt.date.fromisoformat(f"{end}-01")
    out = []
    y, m = s.year, s.month
    while (y, m) <= (e.year, e.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_file_names(service: str, months: Iterable[str]) -> list[str]:
    """Names of monthly trip files: ``{service}_tripdata_{yyyy-MM}.csv``."""
    return [f"{service}_tripdata_{m}.csv" for m in months]


def read_monthly(files: DataFrame, service: str, start: str, end: str,
                 file_column: str = "source_file") -> DataFrame:
    """Rows of every monthly file of ``service`` from ``start``'s month to ``end``'s, both included.

    ``files`` is the service's trip rows tagged with the file they came from.
    Months with no rows are reported as missing and skipped.
    """
    wanted = monthly_file_names(service, months_between(start, end))
    picked = files.filter(F.col(file_column).isin(wanted))
    present = {r[0] for r in picked.select(file_column).distinct().collect()}
    for name in wanted:
        if name not in present:
            log.warning("monthly file %s is missing; skipped", name)
    return picked


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A small typed lookup table from a headered CSV."""
    return read_csv_typed(spark, path, schema)


def create_external_table(spark: SparkSession, name: str, path: str,
                          source: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Name files in place as a table, without copying them."""
    spark.catalog.createTable(name, path=path, source=source, schema=schema)
    return spark.table(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL as a view with no stored data."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of a block, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def footer_count(spark: SparkSession, path: str) -> int:
    """Row count of a Parquet table answered from file footers; no column is decoded.

    Uses the V2 Parquet reader with aggregate pushdown for this one count.
    """
    v1 = spark.conf.get("spark.sql.sources.useV1SourceList", "")
    without_parquet = ",".join(s for s in v1.split(",") if s.strip() and s.strip() != "parquet")
    with session_conf(spark, {"spark.sql.sources.useV1SourceList": without_parquet,
                              "spark.sql.parquet.aggregatePushdown": "true"}):
        return spark.read.parquet(path).agg(F.count(F.lit(1))).collect()[0][0]
