"""Table sources and sinks: declared schemas, readers and writers."""

from tillroll.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
