"""Predefined queries over a directory of tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
tables use a new directory under ``spark.checkpoint.dir`` and never modify their input. A
``<NAME>_SQL`` constant next to a query is the equivalent DuckDB SQL, used as a test reference.
"""
