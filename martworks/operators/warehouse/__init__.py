"""Staging models, marts, reports and data quality checks for the order warehouse."""
