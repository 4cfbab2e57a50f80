"""Structured Streaming jobs over incoming posts."""
