"""Reading exported tables, loading them cleaned, and writing outputs."""

from ledgerspark.sources.tables import SchemaMismatch, Tables, check_schema, read_table, table_path

__all__ = ["SchemaMismatch", "Tables", "check_schema", "read_table", "table_path"]
