"""Relational operators and data checks."""

from tripflow.operators import quality, relational
from tripflow.operators.relational import (
    add_provenance,
    conditional_share,
    count_distinct,
    count_rows,
    dedupe_first,
    dedupe_latest,
    distinct_rows,
    drop_null_keys,
    filter_calendar,
    filter_rows,
    filter_time_range,
    first_n,
    first_per_key,
    group_aggregate,
    keep_columns,
    lookup_inner,
    lookup_left,
    lookup_roles,
    rename_cast,
    sized_broadcast,
    snake_case,
    snake_case_columns,
    sort_rows,
    top_k,
    union_by_name,
    union_tagged,
    unify_time_columns,
    unmatched_rows,
)

__all__ = [
    "add_provenance",
    "conditional_share",
    "count_distinct",
    "count_rows",
    "dedupe_first",
    "dedupe_latest",
    "distinct_rows",
    "drop_null_keys",
    "filter_calendar",
    "filter_rows",
    "filter_time_range",
    "first_n",
    "first_per_key",
    "group_aggregate",
    "keep_columns",
    "lookup_inner",
    "lookup_left",
    "lookup_roles",
    "quality",
    "relational",
    "rename_cast",
    "sized_broadcast",
    "snake_case",
    "snake_case_columns",
    "sort_rows",
    "top_k",
    "union_by_name",
    "union_tagged",
    "unify_time_columns",
    "unmatched_rows",
]
