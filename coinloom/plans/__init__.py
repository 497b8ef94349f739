"""Batch jobs, organised by domain.

Each module exposes its logic as DataFrame transformations and as ``@job`` entry points that take a
SparkSession and a directory of market tables. Jobs that write data also take an ``output``
directory, which defaults to a new directory in shared storage. A ``.sql`` file named after a job
contains the equivalent DuckDB query, and the tests compare the two results.
"""
