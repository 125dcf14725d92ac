"""Structured Streaming jobs that keep tables up to date. Late data is always accepted, so there are no watermarks."""
