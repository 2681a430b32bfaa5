"""Structured Streaming jobs over delivered song lines and song records."""
