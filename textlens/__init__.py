"""Prepare and profile Arabic text corpora and detect machine-generated text with Spark."""

__version__ = "0.1.0"
