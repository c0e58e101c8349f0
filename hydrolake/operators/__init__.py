"""Reusable DataFrame operators, keyed by station or by any grouping columns."""
