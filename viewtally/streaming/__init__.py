"""Structured Streaming jobs and the helpers that start and supervise them."""
