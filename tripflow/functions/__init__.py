"""Column-level helpers: each takes and returns a ``Column``, so Catalyst keeps
them inside whole-stage code generation (no Python runs per row)."""

from tripflow.functions.columns import (
    calendar_date,
    date_in_zone,
    duration_hours,
    epoch_millis_to_instant,
    epoch_seconds,
    exact_sum,
    fill_default,
    format_iso,
    map_codes,
    minute_boundaries,
    month_start,
    parse_iso_instant,
    parse_iso_with_offset,
    round_half_away,
    round_to_int,
    row_hash,
    safe_cast,
    surrogate_key,
    to_decimal,
    instant,
    wall_clock,
    wall_clock_to_epoch_millis,
    wall_clock_to_instant,
)

__all__ = [
    "calendar_date",
    "date_in_zone",
    "duration_hours",
    "epoch_millis_to_instant",
    "epoch_seconds",
    "exact_sum",
    "fill_default",
    "format_iso",
    "map_codes",
    "minute_boundaries",
    "month_start",
    "parse_iso_instant",
    "parse_iso_with_offset",
    "round_half_away",
    "round_to_int",
    "row_hash",
    "safe_cast",
    "surrogate_key",
    "to_decimal",
    "instant",
    "wall_clock",
    "wall_clock_to_epoch_millis",
    "wall_clock_to_instant",
]
