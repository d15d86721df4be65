"""Input tables: declared schemas, loading and validation."""

from tributary.sources.tables import (
    INPUT_TABLES, SCHEMAS, SchemaMismatch, Tables, check_schemas, load_tables,
)

__all__ = ["INPUT_TABLES", "SCHEMAS", "SchemaMismatch", "Tables", "check_schemas", "load_tables"]
