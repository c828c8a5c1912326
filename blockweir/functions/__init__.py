"""Column expressions: quantities, labels, digests and the binary block payload."""
