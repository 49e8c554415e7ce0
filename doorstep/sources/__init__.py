"""Readers for the service's tables, CSV and JSON extracts, databases and catalogs."""
