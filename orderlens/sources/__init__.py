"""Readers and writers of the raw layer and the published tables."""

from orderlens.sources.raw import RAW_TABLES, FACT_INPUTS, read_raw_table, read_raw_tables

__all__ = ["RAW_TABLES", "FACT_INPUTS", "read_raw_table", "read_raw_tables"]
