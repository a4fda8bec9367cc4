"""Readers with declared schemas and idempotent writers."""

from tessera.sources.tables import Tables, read_table, schema_of, table_path

__all__ = ["Tables", "read_table", "schema_of", "table_path"]
