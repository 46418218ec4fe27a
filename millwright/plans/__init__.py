"""Built-in jobs. Each is a function that takes ``(spark, data_dir)`` plus options and returns its main result.

Jobs that write tables, reports or models take an ``output`` directory. Modules ending in ``_sql`` contain DuckDB SQL
reference implementations that the tests compare the jobs against.
"""
