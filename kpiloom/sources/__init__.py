"""Readers for the raw tables: Parquet folders with declared schemas, and JDBC."""

from kpiloom.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
