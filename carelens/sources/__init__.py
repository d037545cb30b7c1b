"""Readers and writers for raw extracts, clean tables and published views."""

from carelens.sources.tables import CLAIM_LINE_TABLES, RawTables, read_table

__all__ = ["CLAIM_LINE_TABLES", "RawTables", "read_table"]
