"""Summaries of the catalog for charts, maps and the dashboard."""
