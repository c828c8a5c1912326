"""Convert fetched rows into typed, nested and encoded blocks, and decode block payloads."""
