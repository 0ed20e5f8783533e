"""Relational building blocks: projections, filters, lookups, dedup, top-k, unions.

Lookups are joined with a broadcast only after a bounded count proves the
dimension small; beyond the bound the join falls back to a shuffle join,
which adaptive execution can still split when a key is skewed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.functions.columns import wall_clock

# Largest dimension (rows) that lookups broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 200_000

OrderSpec = str | Column


def bounded_rows(df: DataFrame, limit: int) -> int:
    """Row count of ``df``, counting at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count()


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast when a bounded count shows it holds at most ``max_rows`` rows."""
    return F.broadcast(dim) if bounded_rows(dim, max_rows) <= max_rows else dim


# ---------------------------------------------------------------- projections

def keep_columns(df: DataFrame, columns: Sequence[str], default: Any = "N/A") -> DataFrame:
    """Project a run-time column list; a column the frame lacks gets ``default``."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(default).alias(c) for c in columns])


def rename_cast(df: DataFrame, mapping: Mapping[str, tuple[str, str | None] | Column]) -> DataFrame:
    """Select ``{new_name: (source_column, type_or_None) | Column}`` in mapping order."""
    cols = []
    for new, spec in mapping.items():
        if isinstance(spec, Column):
            cols.append(spec.alias(new))
        else:
            src, typ = spec
            c = F.col(src)
            cols.append((c.cast(typ) if typ else c).alias(new))
    return df.select(*cols)


def add_provenance(df: DataFrame, filename: bool = True, **literals: Any) -> DataFrame:
    """Add the source file name (from file metadata) and run-level constants."""
    if filename:
        df = df.withColumn("filename", F.col("_metadata.file_name"))
    return df.withColumns({k: F.lit(v) for k, v in literals.items()}) if literals else df


def unify_time_columns(df: DataFrame) -> DataFrame:
    """Copy ``tpep_*`` times, or else ``lpep_*``, to ``pickup_datetime`` / ``dropoff_datetime``."""
    cols = set(df.columns)

    def pick(kind: str) -> Column:
        options = [F.col(f"{p}_{kind}_datetime") for p in ("tpep", "lpep") if f"{p}_{kind}_datetime" in cols]
        return F.coalesce(*options) if len(options) > 1 else (options[0] if options else F.lit(None))

    return df.withColumns({"pickup_datetime": pick("pickup"), "dropoff_datetime": pick("dropoff")})


def snake_case(name: str) -> str:
    """``PULocationID`` -> ``pu_location_id``; ``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return re.sub(r"_+", "_", s).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower snake case."""
    return df.withColumnsRenamed({c: snake_case(c) for c in df.columns})


def drop_null_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any identifier column is NULL."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.filter(cond)


def filter_time_range(df: DataFrame, column: str, start: Any, end: Any, closed: bool = False,
                      partition_col: str | None = None) -> DataFrame:
    """``start <= column < end`` (``BETWEEN`` when ``closed``) on a wall-clock column.

    With ``partition_col`` (the day of ``column`` in a day-partitioned table)
    the matching day range is added too, so the scan opens only those days.
    """
    c = F.col(column)
    lo, hi = wall_clock(start), wall_clock(end)
    cond = (c >= lo) & ((c <= hi) if closed else (c < hi))
    if partition_col:
        cond = cond & (F.col(partition_col) >= lo.cast("date")) & (F.col(partition_col) <= hi.cast("date"))
    return df.filter(cond)


def filter_calendar(df: DataFrame, column: str, day: str | None = None, month: str | None = None,
                    year: int | None = None) -> DataFrame:
    """Equality on a calendar day, month (``yyyy-MM``) or year, written as a range."""
    if day:
        start = f"{day} 00:00:00"
        end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
        return df.filter((F.col(column) >= wall_clock(start)) & (F.col(column) < end))
    if month:
        start = f"{month}-01"
        end = F.add_months(F.lit(start).cast("date"), 1).cast("timestamp_ntz")
        return df.filter((F.col(column) >= wall_clock(start)) & (F.col(column) < end))
    if year is not None:
        return df.filter((F.col(column) >= wall_clock(f"{year}-01-01"))
                         & (F.col(column) < wall_clock(f"{year + 1}-01-01")))
    return df


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Conjunction of predicates."""
    return df.filter(reduce(lambda a, b: a & b, predicates)) if predicates else df


# ---------------------------------------------------------------- joins

def lookup_inner(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Add dimension columns; drop facts with no match."""
    return fact.join(sized_broadcast(dim), on, "inner")


def lookup_left(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                fill: Mapping[str, Any] | None = None) -> DataFrame:
    """Keep every fact; ``fill`` gives defaults for dimension columns left NULL."""
    out = fact.join(sized_broadcast(dim), on, "left")
    if fill:
        out = out.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in fill.items()})
    return out


def lookup_roles(fact: DataFrame, dim: DataFrame, dim_key: str,
                 roles: Mapping[str, tuple[str, Mapping[str, str]]], how: str = "left") -> DataFrame:
    """Join one dimension once per role (pickup, dropoff), with role-prefixed columns.

    ``roles`` maps a role to ``(fact_key_column, {dim_column: output_name})``.
    """
    small = sized_broadcast(dim)
    out = fact
    for role, (fact_key, columns) in roles.items():
        side = small.select(F.col(dim_key).alias(f"_{role}_key"),
                            *[F.col(c).alias(name) for c, name in columns.items()])
        out = out.join(side, F.col(fact_key) == F.col(f"_{role}_key"), how).drop(f"_{role}_key")
    return out


def unmatched_rows(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (anti join)."""
    return left.join(right, on, "left_anti")


# ---------------------------------------------------------------- aggregates

def count_rows(df: DataFrame, where: Column | None = None, alias: str = "row_count") -> DataFrame:
    """Global ``COUNT(*)``, optionally filtered."""
    return (df.filter(where) if where is not None else df).agg(F.count(F.lit(1)).alias(alias))


def count_distinct(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias or f"distinct_{column}"))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT columns``."""
    return df.select(*columns).distinct()


def group_aggregate(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[Column]) -> DataFrame:
    """Grouped (or, with no keys, global) aggregate; Spark adds the map-side partial phase."""
    return df.groupBy(*keys).agg(*measures) if keys else df.agg(*measures)


def conditional_share(df: DataFrame, predicate: Column, scale: int = 2, alias: str = "pct") -> DataFrame:
    """Matching count, total count and percentage (half away from zero) in one pass."""
    out = df.agg(F.count_if(predicate).alias("matching"), F.count(F.lit(1)).alias("total"))
    pct = F.when(F.col("total") > 0,
                 F.round(F.col("matching").cast("decimal(38,6)") * 100 / F.col("total"), scale).cast("double"))
    return out.withColumn(alias, pct)


# ---------------------------------------------------------------- dedup

def _order(spec: OrderSpec) -> Column:
    return F.col(spec).asc_nulls_last() if isinstance(spec, str) else spec


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderSpec]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (NULL keys compare equal).

    ``row_number() = 1`` lets Spark insert a partial per-key limit before the
    shuffle, so a key repeated millions of times leaves each map task as one
    row: hot keys are reduced before they reach a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*[_order(o) for o in order_by])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Earliest ``order_by`` per key, NULLs last; ties broken by the smallest other values."""
    return first_per_key(df, keys, [F.col(order_by).asc_nulls_last(),
                                    *[F.col(c).asc_nulls_last() for c in tie_breakers]])


def dedupe_latest(df: DataFrame, keys: Sequence[str], version: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Latest ``version`` per key, NULLs last; ties broken by the smallest other values."""
    return first_per_key(df, keys, [F.col(version).desc_nulls_last(),
                                    *[F.col(c).asc_nulls_last() for c in tie_breakers]])


# ---------------------------------------------------------------- ordering and sets

def sort_rows(df: DataFrame, order_by: Sequence[OrderSpec]) -> DataFrame:
    """Full sort."""
    return df.orderBy(*[_order(o) for o in order_by])


def top_k(df: DataFrame, order_by: Sequence[OrderSpec], k: int) -> DataFrame:
    """First ``k`` rows under ``order_by`` (a per-partition top-k, then a merge)."""
    return df.orderBy(*[_order(o) for o in order_by]).limit(k)


def first_n(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def union_tagged(frames: Mapping[str, DataFrame], tag_column: str,
                 defaults: Mapping[str, Mapping[str, Column]] | None = None) -> DataFrame:
    """``UNION ALL`` by name with a tag per input and constants for columns an input lacks."""
    parts = []
    for tag, frame in frames.items():
        extra = dict((defaults or {}).get(tag, {}))
        extra[tag_column] = F.lit(tag)
        parts.append(frame.withColumns(extra))
    return reduce(lambda a, b: a.unionByName(b), parts)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union over all columns of all inputs, NULL where an input lacks one."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
