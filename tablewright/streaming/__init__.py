"""Structured Streaming sinks that reuse the batch write path."""
