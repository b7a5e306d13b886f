"""Readers for the raw tables, always with declared schemas."""

from quarry.sources.files import (
    count_by, distinct_values, find_documents, read_csv, read_documents, read_matching_files,
)
from quarry.sources.tables import TABLE_SCHEMAS, read_table, table_path

__all__ = [
    "TABLE_SCHEMAS", "count_by", "distinct_values", "find_documents", "read_csv", "read_documents",
    "read_matching_files", "read_table", "table_path",
]
