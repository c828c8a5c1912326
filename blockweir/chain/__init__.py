"""Chain structure derived from blocks: the canonical branch, reorgs, ancestry and lookups by block number."""
