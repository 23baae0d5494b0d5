"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns its main result. Jobs
that also write files accept ``output_dir``, which defaults to a new directory in shared storage.
The ``*_sql`` module next to a job module holds equivalent DuckDB queries used by the tests.
"""
