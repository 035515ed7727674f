"""Deduplicate batch loads and revision messages into one row per event."""
