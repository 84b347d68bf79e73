"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result. Jobs that write
tables or exports also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent SQL queries that the tests use as a reference.
"""
