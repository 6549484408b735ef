"""Structured Streaming jobs that keep staged tables and aggregates current."""
