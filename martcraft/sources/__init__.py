"""Readers and writers: raw extract tables, CSV extracts and stored tables."""
