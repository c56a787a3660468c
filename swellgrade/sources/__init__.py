"""Table sources (declared schemas) and stored-table sinks."""

from swellgrade.sources.sinks import remove_intermediates, stored_path, work_root
from swellgrade.sources.tables import (
    SCHEMAS,
    read_models,
    read_profiles,
    read_responses,
    read_spots,
    read_table,
    read_watches,
)

__all__ = [
    "SCHEMAS",
    "read_models",
    "read_profiles",
    "read_responses",
    "read_spots",
    "read_table",
    "read_watches",
    "remove_intermediates",
    "stored_path",
    "work_root",
]
