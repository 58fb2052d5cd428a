"""Structured Streaming jobs over arriving activity lines and archive files."""
