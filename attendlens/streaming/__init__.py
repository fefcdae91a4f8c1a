"""Structured Streaming jobs keeping roll-ups, marts and the ledger current."""
