"""Structured Streaming jobs: the live metrics job and its variants."""
