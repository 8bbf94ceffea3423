"""Reusable DataFrame operators: dedup, validation and quarantine, merges, keys, matching."""
