"""Structured Streaming load and aggregation jobs that publish each micro-batch exactly once."""
