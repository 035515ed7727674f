"""Operators that prepare a text corpus for training a language model.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as empty, and text is never truncated.
- A document is keyed by both its `doc_id` and its text. Rows with the same key get the same result;
  rows that share only an id (including a null id) are different documents.
- Other columns are never referenced by name, so they cannot cause name collisions. Reports omit
  them, and operators that return documents pass them through unchanged.
- An empty input produces an empty result with the usual schema.
"""
