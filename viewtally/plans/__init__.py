"""Predefined queries over a directory of stored tables, each a function of ``(spark, data_dir)``.

A query connects tables to operators or jobs. Queries that write tables put them in ``output`` or, by
default, in a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, a
constant next to it holds the DuckDB equivalent, and the tests compare the two results.
"""
