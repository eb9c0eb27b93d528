"""Incremental trip jobs on Structured Streaming: trip files arriving over time."""
