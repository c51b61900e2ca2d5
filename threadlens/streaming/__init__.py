"""Structured Streaming jobs over landed submission files."""
