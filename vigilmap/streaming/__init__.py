"""Structured Streaming jobs over arriving incident files."""
