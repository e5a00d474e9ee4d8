"""Readers and writers for tables, CSV files, JSON directories and saved settings."""
