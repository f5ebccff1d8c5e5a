"""Predefined queries over the standard tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new deployment under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
independent reference implementations in DuckDB SQL, which the tests compare against.
"""
