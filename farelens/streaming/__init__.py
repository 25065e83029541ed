"""Structured Streaming versions of the cleaning, monthly summary, quality and pricing jobs."""
