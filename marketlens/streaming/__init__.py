"""Structured Streaming versions of the counting, scoring and price jobs."""
