"""Structured Streaming jobs over arriving delivered files."""
