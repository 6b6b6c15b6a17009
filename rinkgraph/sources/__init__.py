"""Readers and writers: raw tables, the entity cache, result pages, graphs, reports."""
