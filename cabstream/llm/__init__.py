"""Operators that turn a crawl into training text: repeats, copies, leaks, secrets, quality, mixing, chat."""
