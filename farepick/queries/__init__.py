"""Predefined jobs over a folder of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs write any output to a new folder under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as the reference for expected results.
"""
