"""Structured Streaming forms of the jobs: sources, checkpointed sinks and keyed state."""
