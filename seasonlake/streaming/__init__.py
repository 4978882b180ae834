"""Structured Streaming jobs that keep the in-play season and the run-state table current."""
