"""Whole jobs: graph build, enrichment, extraction, prediction, and the query catalogue."""
