"""Structured Streaming jobs for live ingestion and its downstream consumers."""
