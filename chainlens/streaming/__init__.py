"""Structured Streaming sources and continuous jobs."""
