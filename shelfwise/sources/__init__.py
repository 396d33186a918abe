"""Reading and writing tables: source tables, warehouse tables and exports."""

from shelfwise.sources.tables import (
    read_jdbc_table,
    read_sources,
    read_table,
    read_warehouse,
    table_path,
    write_tables,
)

__all__ = [
    "read_jdbc_table",
    "read_sources",
    "read_table",
    "read_warehouse",
    "table_path",
    "write_tables",
]
