"""Structured Streaming jobs over the session log."""
