"""Structured Streaming jobs over landed dump lines."""
