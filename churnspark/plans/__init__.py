"""Batch jobs and reports.

Each job takes a SparkSession and ``data_dir``, the directory containing the input tables as ``<table>.parquet``,
and returns its result as a DataFrame. Jobs that write files also take ``output_dir``; if it is omitted, they
write to a temporary directory that exists for the lifetime of the Spark application.

Each ``*_sql`` module provides DuckDB reference queries that the tests compare with the corresponding jobs.
"""
