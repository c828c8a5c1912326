"""Reports on the activity recorded in the ingested blocks."""
