"""Readers for the raw tables and landed files, and table sinks."""

from fleethealth.sources.tables import Tables, read_table, registry

__all__ = ["Tables", "read_table", "registry"]
