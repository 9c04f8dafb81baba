"""Raw source scans, declared schemas and table sinks."""

from revline.sources.schemas import LEGACY_SCHEMAS, RAW_KEYS, RAW_SCHEMAS, RAW_TABLES
from revline.sources.tables import RawTables, SchemaMismatch, read_raw, read_source

__all__ = ["LEGACY_SCHEMAS", "RAW_KEYS", "RAW_SCHEMAS", "RAW_TABLES", "RawTables",
           "SchemaMismatch", "read_raw", "read_source"]
