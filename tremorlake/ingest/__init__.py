"""Ingestion jobs that move events from the feed through the raw zones into the warehouse."""
