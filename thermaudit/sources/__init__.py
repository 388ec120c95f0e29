"""Sources and sinks: declared schemas, table loading, ingest validation, publishing."""

from thermaudit.sources.tables import InspectionTables, read_table, scan_tables

__all__ = ["InspectionTables", "read_table", "scan_tables"]
