"""Readers and writers: input tables, landed files, CSV exports, published tables and the catalog."""
