"""Shared utilities for corpus operators: document keys, word hashing, block shuffles and graphs."""
