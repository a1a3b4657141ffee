"""Readers and writers: landed Parquet tables, CSV exports, xlsx workbooks, result tables."""

from leadfunnel.sources.tables import LeadTables, MissingColumnsError, read_table

__all__ = ["LeadTables", "MissingColumnsError", "read_table"]
