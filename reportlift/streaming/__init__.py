"""Structured Streaming jobs that incrementally update a dataset and its result tables."""
