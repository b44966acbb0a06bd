"""Batch jobs, grouped by subject.

Each job is a function over DataFrames, followed by an entry point ``(spark, data_dir)`` that runs
it with default parameters on a directory of Parquet tables.
"""
