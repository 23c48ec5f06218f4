"""Readers and writers: raw monthly files and the curated table root."""

from civitas.sources.staging import read_staging
from civitas.sources.tables import Tables, read_table, scan_tables

__all__ = ["Tables", "read_staging", "read_table", "scan_tables"]
