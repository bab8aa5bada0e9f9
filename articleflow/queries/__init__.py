"""Named queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job allocate a new scratch location in the shared checkpoint directory and return the
job's output from there. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
