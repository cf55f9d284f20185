"""Batch and streaming Spark jobs for a multi-tenant office service."""

__version__ = "0.1.0"
