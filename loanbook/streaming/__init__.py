"""Structured Streaming monitors over arriving payment snapshots."""
