"""Reading event tables and CSV exports, and writing results."""

from sessionkit.sources.tables import read_table, EVENT_COLUMNS
from sessionkit.sources.events import bind_events, valid_fragments

__all__ = ["read_table", "EVENT_COLUMNS", "bind_events", "valid_fragments"]
