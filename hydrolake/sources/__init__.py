"""Readers and writers for the catchment tables and result tables."""

from hydrolake.sources.tables import (
    FLOW_SCHEMA,
    INDICES_SCHEMA,
    RAIN_SCHEMA,
    SCHEMAS,
    SITE_SCHEMA,
    SOIL_SCHEMA,
    TMAX_SCHEMA,
    read_csv_typed,
    read_table,
    read_typed,
    require_columns,
    scan_csv,
    table_path,
    write_records,
    write_table,
)
from hydrolake.sources.wide import build_date, wide_to_long

__all__ = [
    "FLOW_SCHEMA",
    "INDICES_SCHEMA",
    "RAIN_SCHEMA",
    "SCHEMAS",
    "SITE_SCHEMA",
    "SOIL_SCHEMA",
    "TMAX_SCHEMA",
    "read_csv_typed",
    "read_table",
    "read_typed",
    "require_columns",
    "scan_csv",
    "table_path",
    "build_date",
    "wide_to_long",
    "write_records",
    "write_table",
]
