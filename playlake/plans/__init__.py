"""Named queries that take a SparkSession and a data directory and return a DataFrame.

Each query connects input tables to operators and jobs. Queries that write tables accept the lake
path as ``storage``, defaulting to a temporary lake on shared storage scoped to the application.
The ``sql`` directory contains plain SQL reference implementations that the tests compare against.
"""
