"""Table sources and sinks."""

from portolan.sources.schemas import SCHEMAS
from portolan.sources.sinks import (
    cast_to_schema,
    insert_into,
    publish_table,
    publish_table_view,
    publish_view,
    read_table,
    replace_table,
    run_dir,
    stage,
    unique_name,
    work_dir,
)
from portolan.sources.tables import load, load_many, table_path

__all__ = [
    "SCHEMAS",
    "cast_to_schema",
    "insert_into",
    "load",
    "load_many",
    "publish_table",
    "publish_table_view",
    "publish_view",
    "read_table",
    "replace_table",
    "run_dir",
    "stage",
    "table_path",
    "unique_name",
    "work_dir",
]
