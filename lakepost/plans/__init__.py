"""Predefined jobs that run on a directory of card and score tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with DuckDB
reference queries that the tests compare the results against.
"""
