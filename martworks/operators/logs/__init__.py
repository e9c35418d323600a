"""Searching, summarizing and monitoring the platform's log events."""
