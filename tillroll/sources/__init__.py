"""Sources and sinks: declared raw schemas, Parquet/CSV/JSON readers and publishing."""

from tillroll.sources.io import (
    append_json,
    checkpoint_base,
    checkpointed,
    load_csv,
    materialize,
    read_if_exists,
    read_raw,
    read_table,
    scan_source,
    table_path,
    work_dir,
    write_clustered,
    write_csv,
    write_json,
)
from tillroll.sources.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema, raw_type

__all__ = [
    "append_json", "checkpoint_base", "checkpointed", "load_csv", "materialize", "read_if_exists", "read_raw", "read_table", "scan_source",
    "table_path", "work_dir", "write_clustered", "write_csv", "write_json",
    "RAW_COLUMNS", "RAW_TABLES", "raw_schema", "raw_type",
]
