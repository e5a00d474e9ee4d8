"""Structured Streaming sources, sinks and running aggregates."""
