"""Readers and writers for tables, CSV files, model artifacts and commit logs."""
