"""Structured Streaming jobs: landed files to bronze, silver and daily tables."""
