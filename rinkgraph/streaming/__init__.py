"""Structured Streaming jobs: season rows to graph triples, page ingest, live league averages."""
