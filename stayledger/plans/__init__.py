"""Runnable jobs. Each takes a Spark session and an input directory and returns a DataFrame.

Jobs that write data also take ``database_dir``, the database directory to persist changes to.
It defaults to a new directory under ``spark.checkpoint.dir``. The input is never modified.

Each job module has a matching ``*_sql`` module with reference queries in plain DuckDB SQL.
The tests compare their results.
"""
