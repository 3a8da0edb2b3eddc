"""Structured Streaming versions of ingest, weekly totals and request resolution."""
