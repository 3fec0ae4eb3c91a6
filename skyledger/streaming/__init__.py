"""Structured Streaming jobs that incrementally keep the tables consistent with a full batch rebuild."""
