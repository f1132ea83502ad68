"""Column expressions: geography, text, parsing and time helpers."""
