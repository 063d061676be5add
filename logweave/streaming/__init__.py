"""Structured Streaming versions of the jobs, with checkpoints and replay-safe sinks."""
