"""Structured Streaming versions of the silver, daily-count and contract jobs."""
