"""Batch jobs that modify a dataset: ingestion, maintenance and summary table refreshes."""
