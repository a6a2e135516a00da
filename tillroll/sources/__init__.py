"""Sources: the shop's tables as typed DataFrames."""

from tillroll.sources.tables import (
    SchemaMismatch,
    Tables,
    check_stored_types,
    read_raw,
    scan_table,
    table_path,
)

__all__ = ["SchemaMismatch", "Tables", "check_stored_types", "read_raw", "scan_table", "table_path"]
