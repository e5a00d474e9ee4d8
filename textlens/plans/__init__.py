"""Execution helpers for partitioning work and materializing intermediate results."""
