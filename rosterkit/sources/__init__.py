"""Declared schemas, extract readers and CSV writers."""

from rosterkit.sources.extracts import Extracts, conform, read_table, table_path

__all__ = ["Extracts", "conform", "read_table", "table_path"]
