"""Readers and writers for datasets, the raw feed, catalog tables and shared folders."""
