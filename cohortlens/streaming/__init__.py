"""Structured Streaming load and state resolution."""
