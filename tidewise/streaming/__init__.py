"""Structured Streaming forms of the jobs: sources, checkpointed sinks, joins, windows and state."""
