"""Readers for the frame tables, the wide CSV upload parser and the CSV sinks."""

from framelab.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
