"""Planning of download ranges, endpoint routing and publish batches."""
