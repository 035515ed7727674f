"""Readers for the feed service, its documents and flat Parquet files."""
