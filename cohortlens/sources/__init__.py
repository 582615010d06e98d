"""Readers and writers: the typed tables, CSV exports, dated archives and the manifest."""

from cohortlens.sources.tables import TABLE_NAMES, read_table, read_tables

__all__ = ["TABLE_NAMES", "read_table", "read_tables"]
