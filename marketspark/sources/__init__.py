"""Sources: table readers and vendor payload triage and decoding."""

from marketspark.sources.tables import conform, empty_frame, read_table, table_path

__all__ = ["conform", "empty_frame", "read_table", "table_path"]
