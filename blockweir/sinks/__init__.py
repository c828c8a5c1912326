"""Data sinks: Parquet tables with atomic commits, the block table and job checkpoints."""
