"""Reusable DataFrame steps: staged observations, star-schema members and keys, hourly series."""
