"""Batch jobs that persist state to a caller-specified location and are safe to rerun."""
