"""Structured Streaming jobs that update tables exactly once, without dropping late data."""
