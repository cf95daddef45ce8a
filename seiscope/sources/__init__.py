"""Typed reads and writes: landed tables, the keyed event table, JSON exports and messages."""

from seiscope.sources.sinks import export_table, to_messages, write_csv, write_json, write_messages
from seiscope.sources.tables import (
    create_table,
    load_with_fallback,
    read_geojson,
    read_json,
    read_table,
    table_path,
    validate,
)

__all__ = [
    "create_table",
    "read_geojson",
    "export_table",
    "load_with_fallback",
    "read_json",
    "read_table",
    "table_path",
    "to_messages",
    "validate",
    "write_csv",
    "write_json",
    "write_messages",
]
