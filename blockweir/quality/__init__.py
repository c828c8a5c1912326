"""Data quality checks for missing, duplicate, corrupt or inconsistent data."""
