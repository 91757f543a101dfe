"""Structured Streaming forms of the incremental jobs, restartable from their checkpoints."""
