"""Structured Streaming jobs that monitor the progress of running migrations."""
