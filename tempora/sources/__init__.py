"""Table sources and sinks with declared schemas."""

from tempora.sources.tables import (
    SCHEMAS,
    conform,
    load,
    read_table,
    save_and_reload,
    write_table,
)

__all__ = ["SCHEMAS", "conform", "load", "read_table", "save_and_reload", "write_table"]
