"""Load planning: calendar windows to fetch, their sizes and their completion status."""
