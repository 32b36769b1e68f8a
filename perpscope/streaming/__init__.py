"""Structured Streaming jobs that keep rollups and signals current."""
