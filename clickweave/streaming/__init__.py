"""Structured Streaming jobs over the live action log."""
