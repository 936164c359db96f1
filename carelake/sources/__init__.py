"""Landed tables and ingest connectors."""
