"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a new directory under ``spark.checkpoint.dir``, then read it back and return it.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB
equivalent. The tests compare the two.
"""
