"""Structured Streaming jobs that incrementally update stored tables, with one commit per trigger."""
