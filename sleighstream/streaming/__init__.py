"""Structured Streaming jobs: the layered pipeline and stream monitoring."""
