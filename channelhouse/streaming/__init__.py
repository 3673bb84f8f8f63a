"""Structured Streaming jobs over landed page folders."""
