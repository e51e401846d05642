"""Structured Streaming jobs that incrementally update tables as rows arrive.

Each job has a ``start_*`` function that takes any streaming DataFrame and returns the running query, and an
entry point that takes a session and a data folder, processes all available files and returns the resulting table.

Data can arrive weeks late and no row may be dropped, so none of the jobs uses a watermark.
"""
