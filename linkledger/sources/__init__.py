"""Readers: catalog tables, Parquet folders, text and JSON lines."""

from linkledger.sources.lines import line_table_scan, text_lines_scan
from linkledger.sources.tables import (
    catalog_table_scan,
    catalog_tables,
    parquet_path,
    register_parquet_tables,
    table_from_folder,
)

__all__ = [
    "line_table_scan",
    "text_lines_scan",
    "catalog_table_scan",
    "catalog_tables",
    "parquet_path",
    "register_parquet_tables",
    "table_from_folder",
]
