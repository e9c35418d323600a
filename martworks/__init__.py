"""Spark jobs for warehouse marts, run records, catalog maintenance and log processing."""

__version__ = "0.1.0"
