"""Streaming: file-stream jobs with checkpointed state, keyed changelog sinks and
restart-safe micro-batch writes."""
