"""Readers for the record stream and the stored tables."""

from pulsegrid.sources.tables import (
    read_aggregates,
    read_records,
    read_scan_states,
    read_stream_metrics,
    read_view_refreshes,
    table_path,
)

__all__ = [
    "read_aggregates", "read_records", "read_scan_states", "read_stream_metrics",
    "read_view_refreshes", "table_path",
]
