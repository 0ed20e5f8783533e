"""Writers and incremental merges over Parquet tables stored by path."""

from tripflow.sinks.writers import (
    append_new_columns,
    csv_to_parquet,
    delete_insert,
    file_size_profile,
    materialize,
    merge_insert_only,
    merge_upsert,
    replace_interval,
    rows_after_high_water,
    table_exists,
    write_append,
    write_jdbc,
    write_json,
    write_partitioned,
    write_replace,
    write_repartitioned,
)

__all__ = [
    "append_new_columns",
    "csv_to_parquet",
    "delete_insert",
    "file_size_profile",
    "materialize",
    "merge_insert_only",
    "merge_upsert",
    "replace_interval",
    "rows_after_high_water",
    "table_exists",
    "write_append",
    "write_jdbc",
    "write_json",
    "write_partitioned",
    "write_replace",
    "write_repartitioned",
]
