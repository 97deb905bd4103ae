"""Batch jobs, one package per domain.

In each package, the transforms take and return DataFrames, `queries` binds them to a directory of
tables, and `sql` provides equivalent DuckDB queries that the tests use as a reference.
"""
