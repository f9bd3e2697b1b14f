"""Reusable DataFrame operators: deduplication, lookups, rollups, calendar
windows, type-2 history, data tests and health monitors."""
