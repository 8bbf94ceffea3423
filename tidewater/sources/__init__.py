"""Readers and writers for raw feeds, catalog tables and landed files."""
