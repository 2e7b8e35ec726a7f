"""Structured Streaming forms of ingest, sessionization and snapshot resolution."""

from tempora.streaming.history import history_stream, read_history
from tempora.streaming.ingest import ingest_stream, read_file_stream
from tempora.streaming.sessions import read_sessions, sessionize_stream
from tempora.streaming.snapshots import resolve_stream, resolved_table

__all__ = [
    "history_stream", "ingest_stream", "read_file_stream", "read_history", "read_sessions", "resolve_stream", "resolved_table",
    "sessionize_stream",
]
