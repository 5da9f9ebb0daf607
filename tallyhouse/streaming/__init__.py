"""Structured Streaming jobs over the live transaction feed and the CSV landing folder."""
