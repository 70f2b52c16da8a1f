"""Structured Streaming jobs over medication events."""
