"""Structured Streaming versions of the clean-layer loads and the monthly mart."""
