"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

All queries use the ``DEMO`` settings. Those that run a job give it a new folder under the session's
checkpoint directory. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL,
which the tests use as a reference.
"""
