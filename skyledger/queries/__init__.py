"""Predefined queries over a directory of input tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
tables use a new lake under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as the reference for expected results.
"""
