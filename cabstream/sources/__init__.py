"""Readers: typed tables, raw feed lines, action logs and broker messages."""
