"""Partitioned tables and the storage layout of the data lake zones."""
