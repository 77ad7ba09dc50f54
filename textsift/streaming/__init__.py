"""Structured Streaming jobs: scoring submitted messages as they arrive."""
