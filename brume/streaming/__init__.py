"""Structured Streaming jobs over the landing zone."""
