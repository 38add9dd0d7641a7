"""Structured Streaming jobs: continuous landing, cleaning and running aggregates."""
