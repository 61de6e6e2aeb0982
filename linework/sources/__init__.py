"""Readers for the line tables and text folders, and the tab-separated sink."""

from linework.sources.tables import read_table, table_path, unique_by_id
from linework.sources.text_files import text_scan, text_scan_with_file
from linework.sources.sinks import kv_text_sink, read_kv_text

__all__ = [
    "kv_text_sink",
    "read_kv_text",
    "read_table",
    "table_path",
    "text_scan",
    "text_scan_with_file",
    "unique_by_id",
]
