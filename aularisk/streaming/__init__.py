"""Structured Streaming ingestion into the warehouse's raw layer."""

from aularisk.streaming.history_ingest import HISTORY_STREAM_SCHEMA, start_history_ingest

__all__ = ["HISTORY_STREAM_SCHEMA", "start_history_ingest"]
