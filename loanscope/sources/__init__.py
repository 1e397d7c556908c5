"""Schemas, readers and ingestion jobs for the raw tables."""
