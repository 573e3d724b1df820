"""Table loading and partitioned readers."""

from eventide.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
