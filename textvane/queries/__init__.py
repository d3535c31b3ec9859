"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files use a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent
DuckDB SQL where possible; the tests compare the results of the two.
"""
