"""Batch jobs. Each takes a SparkSession and the input table folder, and returns a DataFrame.

Jobs that write files also take ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Each ``*_sql`` module is a plain DuckDB SQL reference implementation of
the corresponding job module, used by the tests to verify its results.
"""
