"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write use a temporary dataset in the scratch directory and return the data read back from it.
This provides a dry run of a job on these inputs without modifying a real dataset.
"""
