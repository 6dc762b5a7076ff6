"""Sources and sinks: landed raw inputs, warehouse tables, CSV export."""

from plantwatch.sources.raw import (
    read_equipment_files,
    read_export_files,
    read_landed,
    read_log_files,
    read_map_files,
    scan_tsv_logs,
)
from plantwatch.sources.tables import (
    SchemaMismatch,
    append_table,
    conform,
    export_csv,
    overwrite_partitions,
    overwrite_table,
    read_registered,
    register_tables,
    scan_table,
    table_exists,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "append_table",
    "conform",
    "export_csv",
    "overwrite_partitions",
    "overwrite_table",
    "read_equipment_files",
    "read_export_files",
    "read_landed",
    "read_log_files",
    "read_map_files",
    "read_registered",
    "register_tables",
    "scan_table",
    "scan_tsv_logs",
    "table_exists",
    "table_path",
]
