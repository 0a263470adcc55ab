"""Readers that load Parquet tables, landing directories and archives as DataFrames."""
