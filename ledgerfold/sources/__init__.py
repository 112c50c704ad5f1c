"""Schemas, readers and writers for extracts, catalog tables and files."""
