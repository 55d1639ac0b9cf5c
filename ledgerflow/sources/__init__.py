"""Typed table scans and sinks."""

from ledgerflow.sources.tables import SCHEMAS, read_table
from ledgerflow.sources.sinks import (
    append_table,
    create_table_if_absent,
    path_exists,
    read_if_exists,
    write_table,
)

__all__ = [
    "SCHEMAS", "read_table", "append_table", "create_table_if_absent",
    "path_exists", "read_if_exists", "write_table",
]
