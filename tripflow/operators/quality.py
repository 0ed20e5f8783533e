"""Declarative data checks.

A check yields the offending rows (or values) and passes when there are none.
``run_checks`` evaluates many checks over one table as a handful of Spark
aggregates (all row-level checks fused into a single pass, one grouped pass
per uniqueness key, one anti join per relationship) and returns one report row
per check. Nothing but the report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.relational import sized_broadcast


class CheckFailed(RuntimeError):
    """Raised when a blocking check reports failures."""


# ---------------------------------------------------------------- single checks (offending rows)

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str | Sequence[str]) -> DataFrame:
    """Key values (NULLs excluded) that occur more than once, with their counts."""
    cols = [column] if isinstance(column, str) else list(column)
    nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.filter(nonnull).groupBy(*cols).count().filter(F.col("count") > 1)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeated composite keys."""
    return df.groupBy(*columns).count().filter(F.col("count") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Rows whose ``column`` lies outside ``values``; NULL passes."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Rows with a non-NULL foreign key that has no parent row."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).distinct()
    return (df.filter(F.col(column).isNotNull())
            .join(sized_broadcast(keys), F.col(column) == F.col("_parent_key"), "left_anti"))


def check_sign(df: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Rows with a negative value (``strict``: zero too); NULL passes."""
    return df.filter(F.col(column) <= 0) if strict else df.filter(F.col(column) < 0)


def check_custom(spark: SparkSession, query: str, expected: Any, **params: Any) -> DataFrame:
    """One row: the scalar result of a parameterised SQL query against ``expected``."""
    got = spark.sql(query, args=params or None)
    value = got.select(F.col(got.columns[0]).alias("value"))
    return value.select("value", (F.col("value") == F.lit(expected)).alias("ok"))


def check_freshness(df: DataFrame, column: str, now: Any, warn_hours: float = 24,
                    error_hours: float = 48) -> DataFrame:
    """Grade the age of the newest ``column`` value: pass, warn or error (NULL newest: error)."""
    from tripflow.functions.columns import epoch_seconds, wall_clock
    newest = df.agg(F.max(column).alias("max_loaded_at"))
    age = (epoch_seconds(wall_clock(now)) - epoch_seconds(F.col("max_loaded_at"))) / F.lit(3600.0)
    return newest.select(
        "max_loaded_at",
        age.cast("double").alias("age_hours"),
        F.when(F.col("max_loaded_at").isNull(), "error")
         .when(age > error_hours, "error").when(age > warn_hours, "warn").otherwise("pass").alias("status"))


# ---------------------------------------------------------------- contracts

@dataclass(frozen=True)
class ColumnContract:
    name: str
    data_type: str


def contract_report(df: DataFrame, contract: Sequence[ColumnContract]) -> DataFrame:
    """One row per declared column (and per undeclared extra column).

    ``ok`` compares names case-insensitively and types exactly. Built from the
    table's schema only; no data is read.
    """
    actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    declared = {c.name.lower() for c in contract}
    rows = [(c.name, c.data_type, actual.get(c.name.lower()),
             actual.get(c.name.lower()) == c.data_type) for c in contract]
    rows += [(f.name, None, f.dataType.simpleString(), False)
             for f in df.schema.fields if f.name.lower() not in declared]
    schema = "column_name string, declared_type string, actual_type string, ok boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def enforce_contract(df: DataFrame, contract: Sequence[ColumnContract], new_columns: bool = False) -> DataFrame:
    """Reject ``df`` (raise) when its names or types differ from ``contract``; else return it.

    With ``new_columns`` it may have columns that the contract does not declare.
    """
    report = contract_report(df, contract)
    bad = [r for r in report.collect() if not r["ok"] and not (new_columns and r["declared_type"] is None)]
    if bad:
        raise CheckFailed("contract violated: " + ", ".join(
            f"{r['column_name']} declared {r['declared_type']} got {r['actual_type']}" for r in bad))
    return df


# ---------------------------------------------------------------- suites

@dataclass(frozen=True)
class Check:
    """One declared test: ``kind`` is not_null, unique, unique_combination,
    accepted_values, relationships or non_negative."""
    kind: str
    columns: tuple[str, ...]
    values: tuple[Any, ...] = ()
    parent: DataFrame | None = field(default=None, compare=False)
    parent_field: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def not_null(*cols: str) -> list[Check]:
    return [Check("not_null", (c,)) for c in cols]


def unique(col: str) -> Check:
    return Check("unique", (col,))


def unique_combination(*cols: str) -> Check:
    return Check("unique_combination", tuple(cols))


def accepted_values(col: str, values: Sequence[Any]) -> Check:
    return Check("accepted_values", (col,), tuple(values))


def relationships(col: str, parent: DataFrame, parent_field: str) -> Check:
    return Check("relationships", (col,), parent=parent, parent_field=parent_field)


def non_negative(col: str) -> Check:
    return Check("non_negative", (col,))


REPORT_COLUMNS = ["model", "test", "column_name", "failures"]


def run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df``; one row per check: model, test, column_name, failures.

    Row-level counts (not_null, non_negative, accepted_values) share one
    aggregate; uniqueness checks group by their key; relationships use an
    anti join against the parent's distinct keys.
    """
    parts: list[DataFrame] = []
    row_level: list[tuple[Check, Column]] = []
    for chk in checks:
        c = F.col(chk.columns[0])
        if chk.kind == "not_null":
            row_level.append((chk, F.count_if(c.isNull())))
        elif chk.kind == "non_negative":
            row_level.append((chk, F.count_if(c < 0)))
        elif chk.kind == "accepted_values":
            row_level.append((chk, F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(chk.values)), c))))
        elif chk.kind in ("unique", "unique_combination"):
            cols = list(chk.columns)
            src = df.filter(reduce(lambda a, b: a & b, [F.col(x).isNotNull() for x in cols])) \
                if chk.kind == "unique" else df
            dup = src.groupBy(*cols).count().filter(F.col("count") > 1)
            parts.append(dup.agg(F.count(F.lit(1)).alias("failures"))
                         .select(*_labels(model, chk), "failures"))
        elif chk.kind == "relationships":
            assert chk.parent is not None and chk.parent_field is not None
            bad = check_relationships(df, chk.columns[0], chk.parent, chk.parent_field)
            parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(*_labels(model, chk), "failures"))
        else:
            raise ValueError(f"unknown check kind {chk.kind!r}")
    if row_level:
        fused = df.agg(*[expr.alias(f"_c{i}") for i, (_, expr) in enumerate(row_level)])
        stack = ", ".join(f"'{chk.kind}', '{chk.column_name}', `_c{i}`" for i, (chk, _) in enumerate(row_level))
        parts.append(fused.select(
            F.lit(model).alias("model"),
            F.expr(f"stack({len(row_level)}, {stack}) as (test, column_name, failures)"))
            .select("model", "test", "column_name", "failures"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("failures", F.col("failures").cast("bigint"))


def _labels(model: str, chk: Check) -> list[Column]:
    return [F.lit(model).alias("model"), F.lit(chk.kind).alias("test"), F.lit(chk.column_name).alias("column_name")]


def with_status(report: DataFrame) -> DataFrame:
    """Add ``status``: 'pass' when failures is 0, else 'fail'."""
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def raise_on_failures(report: DataFrame, label: str = "checks") -> DataFrame:
    """Fail the run when any report row has status 'fail'; return the report otherwise.

    The report is computed first, so every check is reported before failing.
    """
    rows = report.collect()
    failed = [r for r in rows if r["status"] != "pass"]
    if failed:
        raise CheckFailed(f"{len(failed)} of {len(rows)} {label} failed: "
                          + "; ".join(str(r.asDict()) for r in failed))
    return report
