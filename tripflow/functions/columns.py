"""Scalar Column functions used across the models.

All of them are built from Spark's own expressions. Wall-clock arithmetic is
done against a fixed ``TIMESTAMP_NTZ`` epoch so the result never depends on
the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Canonical money and distance type of the warehouse (three decimal places).
MONEY = "decimal(18,3)"

# Text standing in for NULL inside a surrogate key, so NULL and '' differ.
NULL_KEY_TOKEN = "_null_"



def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def wall_clock(value: Any) -> Column:
    """A ``timestamp_ntz`` literal from text, a ``date`` or a naive ``datetime``.

    Built by casting text, so the session and process time zones play no part.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def instant(value: Any) -> Column:
    """A ``timestamp`` (instant) literal. Naive values are read as UTC."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep="T")
    else:
        text = str(value).replace(" ", "T")
    return F.lit(text + "Z").cast("timestamp")


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(columns: Iterable[ColumnLike], separator: str = "", binary: bool = False) -> Column:
    """MD5 of the columns' texts joined by ``separator``: lowercase hex, or its 16 bytes if ``binary``.

    NULL hashes as empty text, so rows equal in every listed field share a
    hash. With the default empty separator, (1, 23) and (12, 3) collide,
    which is the behaviour of the monthly loader this reproduces.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns]
    digest = F.md5(F.concat_ws(separator, *parts))
    return F.unhex(digest) if binary else digest


def surrogate_key(columns: Iterable[ColumnLike]) -> Column:
    """Deterministic id from key columns: MD5 of their texts joined by '-'."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def round_to_int(c: ColumnLike, strict: bool = True, to: str = "int") -> Column:
    """Integer cast that rounds half away from zero first (1.5 -> 2, -1.5 -> -2).

    Text is read through a double. With ``strict`` an impossible cast fails
    the job; otherwise it yields NULL.
    """
    c = _col(c)
    as_double = c.cast("double") if strict else c.try_cast("double")
    rounded = F.round(as_double, 0)
    return rounded.cast(to) if strict else rounded.try_cast(to)


def safe_cast(c: ColumnLike, data_type: str, strict: bool = False) -> Column:
    """``try_cast`` (NULL on failure) unless ``strict``, then a failing cast."""
    c = _col(c)
    return c.cast(data_type) if strict else c.try_cast(data_type)


def to_decimal(c: ColumnLike, data_type: str = MONEY) -> Column:
    """Cast a double to a fixed decimal, rounding half up at the last place."""
    return _col(c).cast(data_type)


def exact_sum(c: ColumnLike, scale: int = 3) -> Column:
    """Exact sum of a ``decimal(p, scale)`` column, as ``decimal(38, scale)``.

    The values are summed as whole units of ``10**-scale`` in a ``bigint``,
    which keeps the aggregate on fixed-width, code-generated buffers (a
    decimal sum of this precision would use arbitrary-precision buffers). An
    overflow fails the job rather than wrapping.
    """
    unit = 10 ** scale
    units = F.sum((_col(c) * F.lit(unit)).cast("bigint"))
    return (units.cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal(38,{scale})")


def map_codes(c: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """``CASE`` over literal codes with no ``ELSE``: other codes give NULL."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr if expr is not None else F.lit(None)


def fill_default(c: ColumnLike, value: Any) -> Column:
    """Replace NULL with a default value."""
    return F.coalesce(_col(c), F.lit(value))


def epoch_seconds(c: ColumnLike) -> Column:
    """Whole seconds between 1970-01-01 00:00:00 and a wall-clock timestamp."""
    return F.timestamp_diff("SECOND", _ntz_epoch(), _col(c).cast("timestamp_ntz"))


def minute_boundaries(start: ColumnLike, end: ColumnLike) -> Column:
    """Minute boundaries crossed between two times (10:00:59 to 10:01:01 is 1).

    Equal to the difference of both times truncated to the minute; negative
    when ``end`` precedes ``start``; NULL when either is NULL.
    """
    return (F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)).cast("bigint")


def duration_hours(start: ColumnLike, end: ColumnLike, scale: int = 2) -> Column:
    """Elapsed whole seconds over 3600, rounded half up to ``scale`` places."""
    seconds = (epoch_seconds(end) - epoch_seconds(start)).cast("decimal(20,0)")
    return F.round(seconds / F.lit(3600), scale).cast("double")


def round_half_away(c: ColumnLike, scale: int = 2) -> Column:
    """Round half away from zero, exactly, on the decimal value of ``c``."""
    return F.round(_col(c).cast("decimal(38,10)"), scale).cast("double")


def calendar_date(c: ColumnLike) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(c).cast("timestamp_ntz").cast("date")


def month_start(c: ColumnLike) -> Column:
    """First day of the month of a wall-clock timestamp, as a date."""
    return F.trunc(calendar_date(c), "month")


def date_in_zone(c: ColumnLike, zone: str = "UTC") -> Column:
    """Calendar date of an instant as seen in ``zone``."""
    return F.convert_timezone(None, F.lit(zone), _col(c).cast("timestamp")).cast("date")


def epoch_millis_to_instant(c: ColumnLike) -> Column:
    """Epoch milliseconds to an instant (``timestamp``)."""
    return F.timestamp_millis(_col(c))


def wall_clock_to_epoch_millis(c: ColumnLike) -> Column:
    """Epoch milliseconds of a wall-clock time read as UTC."""
    return F.timestamp_diff("MILLISECOND", _ntz_epoch(), _col(c).cast("timestamp_ntz"))


def wall_clock_to_instant(c: ColumnLike) -> Column:
    """A wall-clock time read as UTC, as an instant (``timestamp``)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _ntz_epoch(), _col(c).cast("timestamp_ntz")))


def format_iso(c: ColumnLike) -> Column:
    """Wall-clock timestamp as ``yyyy-MM-ddTHH:mm:ss`` text (seconds precision)."""
    return F.date_format(_col(c).cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss")


def parse_iso_instant(c: ColumnLike) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text read as a UTC instant; NULL if malformed."""
    text = _col(c)
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat(text, F.lit("Z")),
                                         F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def parse_iso_with_offset(c: ColumnLike) -> Column:
    """ISO text with a UTC offset (``+00:00``, ``-04:00``) as an instant."""
    return F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
