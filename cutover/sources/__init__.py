"""Sources and sinks: declared-schema scans and the versioned table store."""

from cutover.sources.tables import read_table, read_tables, source_scan

__all__ = ["read_table", "read_tables", "source_scan"]
