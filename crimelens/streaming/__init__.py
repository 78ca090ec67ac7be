"""Structured Streaming jobs over arriving monthly files."""
