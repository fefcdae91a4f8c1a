"""Text-corpus preparation: filtering, deduplication, search and packing for model training data."""
