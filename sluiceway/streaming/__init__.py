"""Structured Streaming jobs: replayed tables, keyed state, checkpointed sinks."""
