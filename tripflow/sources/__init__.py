"""Readers. Every reader returns a lazy DataFrame; nothing is collected."""

from tripflow.sources.files import (
    create_external_table,
    create_view,
    footer_count,
    load_seed,
    load_table,
    monthly_file_names,
    months_between,
    read_csv,
    read_csv_typed,
    read_json_records,
    read_monthly,
    read_parquet,
    read_parquet_by_name,
)
from tripflow.sources.paged import fetch_pages, take_pages_until_empty
from tripflow.sources.topics import read_topic

__all__ = [
    "create_external_table",
    "create_view",
    "fetch_pages",
    "footer_count",
    "load_seed",
    "load_table",
    "monthly_file_names",
    "months_between",
    "read_csv",
    "read_csv_typed",
    "read_json_records",
    "read_monthly",
    "read_parquet",
    "read_parquet_by_name",
    "read_topic",
    "take_pages_until_empty",
]
