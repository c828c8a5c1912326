"""Batch jobs that backfill, incrementally load and export the block table."""
