"""Explicit schemas and readers for the input tables."""

from slotwise.sources.files import GRID_EXPORT_SCHEMA, read_grid_exports, read_template_files
from slotwise.sources.tables import (
    EVENT_FEEDS_SCHEMA,
    SHEET_ROWS_SCHEMA,
    SITES_SCHEMA,
    TEMPLATES_SCHEMA,
    SourceTables,
    read_event_feeds,
    read_sheet_rows,
    read_sites,
    read_templates,
)

__all__ = [
    "GRID_EXPORT_SCHEMA",
    "read_grid_exports",
    "read_template_files",
    "EVENT_FEEDS_SCHEMA",
    "SHEET_ROWS_SCHEMA",
    "SITES_SCHEMA",
    "TEMPLATES_SCHEMA",
    "SourceTables",
    "read_event_feeds",
    "read_sheet_rows",
    "read_sites",
    "read_templates",
]
