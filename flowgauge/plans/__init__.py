"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the data read
back from it. Where an exact result can be defined, the adjacent `*_SQL` constant is a DuckDB
reference implementation. It is not designed to scale; the tests validate the query against it.
"""
