"""Checkpointed file-stream ingest of landed dealer status files (Structured Streaming)."""
