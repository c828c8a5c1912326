"""Data sources: landing tables, JSON replies, live nodes and historical replay."""
