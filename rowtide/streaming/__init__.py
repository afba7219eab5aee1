"""Structured Streaming sinks that update tables incrementally with each micro-batch."""
