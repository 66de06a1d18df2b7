"""Structured Streaming jobs: continuous cleaning and continuously updated aggregates."""
