"""Text corpus preparation for language model training: cleaning, deduplication, search, mixing and packing."""
