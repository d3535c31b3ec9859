"""Streaming jobs that incrementally update scores, counts and metrics."""
