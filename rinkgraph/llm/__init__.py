"""Training-data operators over text tables: deduplication, scoring, search, mixing, encoding and sharding."""
