"""Data quality audits of feed responses and flattened rows to detect data loss and duplicates."""
