"""Stored tables, raw extracts and declared-schema extraction."""
