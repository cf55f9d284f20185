"""Ingestion of source files and database tables, with row-level validation."""
