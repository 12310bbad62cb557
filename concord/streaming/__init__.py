"""Structured Streaming jobs over appended files."""
