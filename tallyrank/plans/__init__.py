"""Predefined queries over the standard tables.

Each query takes a SparkSession and ``data_dir``, the directory containing the tables. Queries that
write files or tables put them under ``spark.checkpoint.dir``, then read back and return the output.
To write to a custom path, call the underlying job directly.

If a result can be expressed in SQL, a ``<QUERY>_SQL`` constant next to the query holds the DuckDB
equivalent. Tests use it as an independent reference implementation.
"""
