"""Readers of raw node output and stored tables, and the table sinks."""
